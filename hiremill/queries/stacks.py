"""Technology co-occurrence queries."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.analytics import stacks
from hiremill.functions.values import is_junior
from hiremill.queries.inputs import load_dictionary, load_master_with_terms
from hiremill.queries.sql_parts import MASTER_MENTIONS_SQL
from hiremill.sources.tables import load


def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and lift for each pair of technologies."""
    return stacks.term_cooccurrence(load_master_with_terms(spark, data_dir))


TECHNOLOGY_PAIRS_SQL = f"""
WITH {MASTER_MENTIONS_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY term) AS postings FROM mentions)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS together, a.postings AS postings_a, b.postings AS postings_b,
    count(*) * (SELECT count(DISTINCT row_id) FROM mentions) / (a.postings * b.postings) AS lift
FROM counted a JOIN counted b USING (row_id) WHERE a.term < b.term
GROUP BY a.term, b.term, a.postings, b.postings
"""


def frequent_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more technologies with at least 0.5% support."""
    return stacks.frequent_stacks(load_master_with_terms(spark, data_dir))


FREQUENT_STACKS_SQL = f"""
WITH RECURSIVE {MASTER_MENTIONS_SQL},
grown AS (
    SELECT row_id, term AS stack, term AS last_term, 1 AS term_count,
        (SELECT count(DISTINCT row_id) FROM mentions) AS everyone
    FROM mentions
    UNION ALL
    SELECT row_id, stack || ',' || term, term, term_count + 1, everyone
    FROM grown JOIN mentions USING (row_id) WHERE term > last_term
    QUALIFY count(*) OVER (PARTITION BY stack, term) >= greatest(3, everyone / 200))
SELECT stack, term_count, count(*) AS postings, count(*) / everyone AS support
FROM grown WHERE term_count > 1
GROUP BY stack, term_count, everyone
"""


def technology_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank technologies by PageRank on the co-occurrence graph."""
    return stacks.term_pagerank(load_master_with_terms(spark, data_dir))


def junior_stack_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of junior postings fully covered by the top N technologies by demand."""
    junior_df = load(spark, data_dir, "master_postings").filter(is_junior())
    return stacks.stack_coverage(load_dictionary(spark, data_dir).extract(junior_df))


JUNIOR_STACK_COVERAGE_SQL = f"""
WITH {MASTER_MENTIONS_SQL},
asked AS (SELECT row_id, term FROM mentions JOIN master_postings USING (row_id) WHERE job_level = 'entry level'),
ranked AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS ranking, count(*) AS postings
    FROM asked GROUP BY term),
needs AS (SELECT min(ranking) AS commonest, max(ranking) AS rarest FROM asked JOIN ranked USING (term) GROUP BY row_id)
SELECT term, ranking, postings, count(*) FILTER (commonest <= ranking AND ranking < rarest) AS partly_met,
    count(*) FILTER (rarest <= ranking) AS fully_met, fully_met / count(*) AS coverage
FROM ranked, needs
GROUP BY term, ranking, postings
"""
