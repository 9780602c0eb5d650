"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BACKOFF_SCORES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS MATERIALIZED (
    SELECT *, lag(word) OVER w AS back_1, lag(word, 2) OVER w AS back_2
    FROM (SELECT row_no, len(words) AS own, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY row_no ORDER BY place)),
counted AS (
    SELECT row_no, place, least(place, 3) AS longest, greatest(count(*) OVER () - own, 1) AS others,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, row_no) AS unigram,
           count(back_1) OVER (PARTITION BY back_1, word)
               - count(back_1) OVER (PARTITION BY back_1, word, row_no) AS bigram,
           count(back_2) OVER (PARTITION BY back_2, back_1, word)
               - count(back_2) OVER (PARTITION BY back_2, back_1, word, row_no) AS trigram
    FROM places),
scored AS (
    SELECT row_no, longest, sign(unigram) + sign(bigram) + sign(trigram) AS matched,
           pow(0.4::DOUBLE, longest - matched) * CASE matched WHEN 3 THEN trigram / lag(bigram) OVER w
                                                              WHEN 2 THEN bigram / lag(unigram) OVER w
                                                              ELSE greatest(unigram, 1) / others END AS score
    FROM counted WINDOW w AS (PARTITION BY row_no ORDER BY place))
SELECT doc_id, count(score) AS n_words, count(*) FILTER (matched = 0) AS n_unknown,
       count(*) FILTER (matched = longest) AS n_full_matches, coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (row_no) GROUP BY row_no, doc_id"""
