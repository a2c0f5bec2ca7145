-- The firmest phrases of each language over the table documents, counted directly.
with pieces as (
  select coalesce(lang, 'und') as lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\x0A-\x0D]')) as piece
  from documents),
words as (
  select lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') as ws from pieces),
phrases as (
  select lang, k, unnest(list_transform(range(1, len(ws) - k + 2), lambda i: array_to_string(ws[i:i + k - 1], ' '))) as phrase
  from words, range(1, 4) as lengths(k)),
f as (select lang, k, phrase, count(*) as a from phrases group by all),
sizes as (select lang, sum(a)::bigint as n from f where k = 1 group by lang),
cuts as (
  select lang, k, phrase, a, cut, array_to_string(string_split(phrase, ' ')[:cut], ' ') as head,
         array_to_string(string_split(phrase, ' ')[cut + 1:], ' ') as tail
  from f, range(1, 3) as places(cut) where k > 1 and cut < k and a >= 10),
scored as (
  select c.lang, c.k, c.phrase, c.a, c.cut, l.a as l, r.a as r,
         (1000000::hugeint * c.a * c.a // (l.a::hugeint * r.a))::bigint as score
  from cuts c join f l on l.lang = c.lang and l.phrase = c.head and l.k = c.cut
              join f r on r.lang = c.lang and r.phrase = c.tail and r.k = c.k - c.cut),
best as (select * from scored qualify row_number() over (partition by lang, phrase order by score, cut) = 1),
kept as (
  select * from best b where not exists (
    select 1 from best t where t.lang = b.lang and t.k > b.k and 100 * t.a >= 50 * b.a
      and contains(' ' || t.phrase || ' ', ' ' || b.phrase || ' ')))
select lang, row_number() over (partition by lang order by score desc, a desc, encode(phrase)) as rank, phrase, a, l, r, n, score
from kept join sizes using (lang) qualify rank <= 2000
