"""Encode texts with a word-level byte-pair vocabulary and decode them again.

A batch's new distinct words are walked in sorted order, which is a depth-first
walk of their trie.  Each prefix keeps the last token of its encoding and where
that token starts, so words with a common beginning share its encoding.  The
next prefix's last token is the one vocabulary suffix that may follow the last
token standing before it.
"""

from __future__ import annotations

import json
import unicodedata

import regex
from pyspark.sql import DataFrame

from rollcall.llm.rowwise import with_text_columns

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = "</w>"
#: Words, and pairs of tokens, that a task remembers before it forgets them all.
REMEMBERED = 400_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(spare)) for b in range(256)}


class WordEncoder:
    """Byte-pair encoding of words, given a tokenizer file's ``vocab`` and ``merges``."""

    def __init__(self, vocab: dict[str, int], merges: list):
        self.vocab = vocab
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.made = {"".join(pair): (*pair, rank) for pair, rank in reversed(self.ranks.items())}
        self.longest = max(map(len, vocab), default=1)
        self.letters = _byte_letters()
        self.whole: dict[str, bool] = {}
        self.follows: dict[tuple[str | None, str], bool] = {}

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merges in order of rank, leftmost first."""
        while len(parts) > 1:
            ranked = [(self.ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
            if not ranked:
                break
            i = min(ranked)[1]
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2:]]
        return parts

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(END) and len(token) > len(END):
            inner = token[:-len(END)]
            return [*inner[:-1], inner[-1] + END]
        return list(token)

    def _fits(self, before: str | None, token: str) -> bool:
        """True when ``token`` can stand in an encoding right after ``before``."""
        if token not in self.whole:
            self.whole[token] = self.merge(self._symbols(token)) == [token]
        fits = self.whole[token] and (before is None or self._stays_apart(before, token))
        self.follows[before, token] = fits
        return fits

    def _stays_apart(self, left: str, right: str) -> bool:
        """True when no merge ever joins the two tokens.

        Their merges are undone from the last to the first.  The pieces that
        touch in between would have been joined if their own merge came before
        the one that used up either of them; of equal merges the left one goes first.
        """
        left_used = right_used = len(self.ranks)
        never = ("", "", -1)
        while True:
            if (rank := self.ranks.get((left, right))) is not None and rank < left_used and rank <= right_used:
                return False
            a, b = self.made.get(left, never), self.made.get(right, never)
            if a[2] > b[2]:
                left, left_used = a[1], a[2]
            elif b[2] >= 0:
                right, right_used = b[0], b[2]
            else:
                return True

    def _last(self, word: str, n: int, states: list, suffix: str) -> tuple[str, int]:
        """Last token of the first ``n`` letters and its start; ``states`` has those of all shorter prefixes."""
        vocab, follows = self.vocab, self.follows
        for start in range(n - 1, max(-1, n - 1 - self.longest), -1):
            token = word[start:n] + suffix
            if token in vocab:
                before = states[start][0]
                fits = follows.get((before, token))
                if fits or fits is None and self._fits(before, token):
                    return token, start
        raise ValueError(f"the vocabulary cannot spell {word!r}")

    def encode(self, words: list[str]) -> dict[str, list[int]]:
        """Token ids of distinct words."""
        vocab, last = self.vocab, self._last
        spelled = sorted((w if w.isascii() and w.isprintable() else w.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters), w)
                         for w in words)
        out, states, previous = {}, [(None, 0)], ""
        for letters, word in spelled:
            shared = 0
            for a, b in zip(letters, previous):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            n = len(letters)
            for length in range(len(states), n):
                states.append(last(letters, length, states, ""))
            token, start = last(letters, n, states, END)
            ids = [vocab[token]]
            while start:
                token, start = states[start]
                ids.append(vocab[token])
            out[word] = ids[::-1]
            previous = letters[:n - 1]
        return out


class TextCodec:
    """Whole texts to ids and back, following a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.encoder = WordEncoder(spec["model"]["vocab"], spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in [*self.encoder.vocab.items(), *self.special.items()]}
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text, lower-cased; special tokens stay as they are written."""
        if self.marks is None or "<|" not in text:
            return WORDS.findall(self._folded(text))
        out = []
        for piece in self.marks.split(text):
            out.extend([piece] if piece in self.special else WORDS.findall(self._folded(piece)))
        return out

    @staticmethod
    def _folded(text: str) -> str:
        if text.isascii():
            return text.lower()
        # A capital sigma always becomes the same small one, also at a word's end.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        pack = lambda ids: b"".join(i.to_bytes(4, "little") for i in ids)
        split = [self.words(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        if len(self.encoder.follows) > REMEMBERED:
            self.encoder.follows = {}
        new = [w for w in set().union(*split) if w not in self.known]
        self.known |= {s: pack([self.special[s]]) for s in new if s in self.special}
        self.known |= {w: pack(ids) for w, ids in self.encoder.encode([w for w in new if w not in self.special]).items()}
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I").tolist()))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``decoded``.

    A null or empty text has no tokens and decodes to an empty text.  Each row
    is handled alone, so repeated rows get equal results and an empty table an
    empty one; columns already named like the new ones are replaced.  Only the
    vocabulary is sent to the tasks; its size does not depend on the corpus.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        codec = TextCodec(definition.value)

        def run(texts: list[str]) -> tuple[list[bytes], list[str]]:
            ids = codec.encode(texts)
            return ids, [codec.decode(i) for i in ids]
        return run

    return with_text_columns(docs, text, {"token_ids": "binary", "decoded": "string"}, start)
