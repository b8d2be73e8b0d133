"""DuckDB reference SQL for the word ranking query in :mod:`tallyloom.plans.models`."""

from tallyloom.plans.common_sql import WITH_WORDS

WORD_GRAPH_RANK = f"""
WITH RECURSIVE adjacent AS MATERIALIZED (
    {WITH_WORDS}
    SELECT word, lead(word) OVER (PARTITION BY row_id ORDER BY pos) AS neighbour
    FROM kept QUALIFY word <> neighbour),
links AS MATERIALIZED (
    SELECT word, neighbour, count(*) AS weight
    FROM (SELECT word, neighbour FROM adjacent UNION ALL SELECT neighbour, word FROM adjacent)
    GROUP BY word, neighbour),
strengths AS MATERIALIZED (SELECT word, sum(weight)::BIGINT AS strength FROM links GROUP BY word),
scores AS (
    SELECT 0 AS iteration, word, 1::DOUBLE AS score FROM strengths
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 + 0.85 * sum(score * weight / strength)
    FROM scores JOIN strengths USING (word) JOIN links USING (word)
    WHERE iteration < 20 GROUP BY iteration, neighbour)
SELECT word, strength, score FROM scores JOIN strengths USING (word) WHERE iteration = 20"""
