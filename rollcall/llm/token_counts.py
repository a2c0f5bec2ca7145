"""Count the tokens of texts of any length with a byte-pair piece model.

A long text is encoded in chunks, so that a task's memory follows the chunk and
not the text.  A chunk starts at a token's boundary in the chunk before, some
tokens before that one's end.  Where both encodings have the same token at the
same place they are joined, and the result is what encoding the whole gives:
an encoding is right if each two neighbours stay apart when merged alone, and
every two neighbours stand side by side in one of the chunks.  If no token is
the same, the chunk starts again further back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from rollcall.llm.rowwise import with_text_columns

#: Bytes of text encoded at a time.
CHUNK = 1 << 18
#: Tokens that two chunks share at first.
OVERLAP = 16
BLANK = "▁"


class TokenCounter:
    """Token counts by a piece model of byte-pair type that leaves texts as they are."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        definition = model_pb2.ModelProto.FromString(model)
        spec = definition.normalizer_spec
        if (definition.trainer_spec.model_type != definition.trainer_spec.BPE or spec.precompiled_charsmap
                or spec.remove_extra_whitespaces or not spec.escape_whitespaces):
            raise ValueError("chunks can be joined only for a byte-pair model that leaves texts as they are")
        self.whole = SentencePieceProcessor(model_proto=model)
        self.lead = BLANK if spec.add_dummy_prefix else ""
        spec.add_dummy_prefix = False
        self.part = SentencePieceProcessor(model_proto=definition.SerializeToString())
        is_byte = definition.SentencePiece.BYTE
        self.sizes = np.array([1 if p.type == is_byte else len(p.piece.encode()) for p in definition.pieces])
        self.chunk, self.overlap = chunk, overlap
        self.widened = 0

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        short = [t if len(t) <= self.chunk else "" for t in texts]
        return [len(ids) if short[i] or not texts[i] else self.count_long(texts[i])
                for i, ids in enumerate(self.whole.encode(short, num_threads=1))]

    def _encode(self, data: bytes, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a part of a text, and where each token starts in the text."""
        ids = np.array(self.part.encode(data[start:stop].decode()), np.int64)
        return ids, start + np.cumsum(self.sizes[ids]) - self.sizes[ids]

    def count_long(self, text: str) -> int:
        """The number of tokens of one text, chunk by chunk."""
        data = (self.lead + text).replace(" ", BLANK).encode()
        begins_letter = lambda at: at == len(data) or data[at] & 0xC0 != 0x80
        done, stop = 0, 0
        ids = starts = np.empty(0, np.int64)
        while stop < len(data):
            stop = min(stop + self.chunk, len(data))
            while not begins_letter(stop):
                stop += 1
            back = self.overlap
            while True:
                first = max(len(ids) - back, 0)
                while first and not begins_letter(starts[first]):
                    first -= 1
                new_ids, new_starts = self._encode(data, starts[first] if len(ids) else 0, stop)
                if first == 0:
                    break
                _, old, new = np.intersect1d(starts[first:], new_starts, assume_unique=True, return_indices=True)
                same = np.flatnonzero(ids[first + old] == new_ids[new])
                if len(same):
                    done += first + old[same[0]]
                    new_ids, new_starts = new_ids[new[same[0]]:], new_starts[new[same[0]]:]
                    break
                back *= 4
                self.widened += 1
            ids, starts = new_ids, new_starts
        return int(done + len(ids))


def count_tokens(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens that the model at ``model_file`` gives each text.

    Begin, end and other special tokens are not added, and their names within a
    text are ordinary text.  A null or empty text has none.  Rows are counted
    one by one, so repeated rows get equal counts and an empty table an empty
    result; a column already named ``n_tokens`` is replaced.  The model is sent to
    the tasks; its size does not depend on the corpus.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        counter = TokenCounter(model.value)
        return lambda texts: (counter.count(texts),)

    return with_text_columns(docs, text, {"n_tokens": "long"}, start)
