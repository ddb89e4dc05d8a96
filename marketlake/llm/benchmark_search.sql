-- The 50 documents that fit each benchmark item best, by a BM25 score in whole numbers.
with split as (
    select doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as terms from documents
), lengths as (
    select doc_id, len(terms) as words from split where len(terms) > 0
), total as (
    select count(*) as documents, sum(words)::bigint as all_words from lengths
), counts as (
    select doc_id, term, count(*) as tf from (select doc_id, unnest(terms) as term from split) group by all
), weights as (
    select term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::bigint as weight from counts, total group by term
), wanted as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) as term from benchmark
), scores as (
    select item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * words * documents) // all_words))))::bigint as score
    from wanted join weights using (term) join counts using (term) join lengths using (doc_id), total group by all
)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 50
