"""Ad, vacancy, job board and search metrics from raw scraped rows (sightings), before deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    left,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    to_date,
    to_json,
    try_divide,
    unhex,
    when,
)

from hiremill.functions.values import has_valid_values
from hiremill.operators.components import connected_components
from hiremill.operators.cooccurrence import count_cooccurrences, with_item_counts
from hiremill.operators.joins import lookup_join, salted_join
from hiremill.schema import SCRAPE_ORDER, URL_KEY, VACANCY_KEY
from hiremill.sources.workspace import materialise

SEARCH_KEY = ("search_location", "search_query")
MAX_GAP_DAYS = 7


def ad_lifetimes(scraped: DataFrame) -> DataFrame:
    """Return the first and last scrape time, sighting counts, and first and last title for each job URL."""
    order = struct(*SCRAPE_ORDER)
    first_seen = F.min("scraped_at")
    last_seen = F.max("scraped_at")
    return (
        scraped.dropna(subset=["job_url"])
        .groupBy("job_url")
        .agg(
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            (datediff(to_date(last_seen), to_date(first_seen)) + 1).alias(
                "days_listed"
            ),
            count("*").alias("sightings"),
            count_distinct("scraped_at").alias("runs"),
            min_by("title", order).alias("first_title"),
            max_by("title", order).alias("last_title"),
        )
    )


def hiring_episodes(scraped: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Sessionise each vacancy's sightings into episodes, splitting at gaps longer than `max_gap_days`.

    A URL is new to an episode unless it was already seen since the episode began. Counting new URLs gives the
    distinct URL count without a join, and lets the windows run on daily aggregates instead of individual sightings.
    """
    vacancy_url_key = [*VACANCY_KEY, "job_url"]
    daily_url_counts = (
        scraped.dropna(subset=list(VACANCY_KEY))
        .groupBy(*vacancy_url_key, to_date("scraped_at").alias("day"))
        .agg(count("*").alias("sightings"))
        .withColumn(
            "seen_before",
            lag("day").over(Window.partitionBy(*vacancy_url_key).orderBy("day")),
        )
    )
    daily_counts = daily_url_counts.groupBy(*VACANCY_KEY, "day", "seen_before").agg(
        F.sum("sightings").alias("sightings"), count("job_url").alias("urls")
    )
    window = Window.partitionBy(*VACANCY_KEY).orderBy("day")
    gap_days = datediff("day", lag("day").over(window))
    with_starts = daily_counts.withColumn(
        "start", when(gap_days.isNull() | (gap_days > max_gap_days), col("day"))
    )
    with_episodes = with_starts.withColumns(
        {
            "episode_no": count("start").over(window).cast("int"),
            "first_day": F.max("start").over(window),
        }
    )
    new_urls = when(col("seen_before") >= col("first_day"), 0).otherwise(col("urls"))
    return with_episodes.groupBy(*VACANCY_KEY, "episode_no", "first_day").agg(
        F.max("day").alias("last_day"),
        F.sum("sightings").alias("sightings"),
        F.sum(new_urls).alias("urls"),
    )


def vacancy_clusters(scraped: DataFrame) -> DataFrame:
    """Cluster rows that are transitively linked by a shared URL or a shared title, company and location.

    Graph nodes are keys, identified by the first 128 bits of their SHA-256 digest, and each row is an edge between
    its two keys. A hot key is therefore a single node rather than a quadratic number of row-to-row edges.
    """

    def hash_key(columns: Sequence[str]) -> Column:
        return unhex(left(sha2(to_json(struct(*columns)), 256), lit(32)))

    url_node, vacancy_node = (
        when(has_valid_values(*key), hash_key(key)) for key in (URL_KEY, VACANCY_KEY)
    )
    keyed = scraped.select(*SCRAPE_ORDER, url_node.alias("a"), vacancy_node.alias("b"))
    row_nodes = materialise(
        keyed.withColumn("b", coalesce("b", "a", hash_key(["row_id"])))
    )
    # Most URLs map to a single vacancy and cannot link clusters, so exclude them from the graph.
    urls = (
        row_nodes.dropna(subset=["a"])
        .groupBy("a")
        .agg((F.min("b") != F.max("b")).alias("connects"))
    )
    edges = lookup_join(
        row_nodes, materialise(urls.filter("connects")), ["a"], ["row_id"], "left_semi"
    )
    labels = connected_components(edges.select("a", "b")).rows.withColumnRenamed(
        "node", "b"
    )
    cluster = coalesce("component", "b").alias("cluster")
    labelled = materialise(
        lookup_join(row_nodes, labels, ["b"], ["row_id"]).select(*SCRAPE_ORDER, cluster)
    )
    clusters = labelled.groupBy("cluster").agg(
        F.min("row_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        min_by("row_id", struct(*SCRAPE_ORDER)).alias("first_row_id"),
    )
    return salted_join(labelled, clusters, ["cluster"], ["row_id"], "inner").select(
        "row_id",
        "cluster_id",
        "cluster_size",
        (col("row_id") == col("first_row_id")).alias("is_first"),
    )


def board_overlap(scraped: DataFrame) -> DataFrame:
    """Return the shared vacancy count and Jaccard similarity for each pair of job boards."""
    valid_rows = scraped.filter(has_valid_values(*VACANCY_KEY, "site"))
    boards_per_vacancy = valid_rows.groupBy(*VACANCY_KEY).agg(
        collect_set("site").alias("sites")
    )
    pairs = with_item_counts(
        materialise(count_cooccurrences(boards_per_vacancy, "sites"))
    )
    return pairs.select(
        col("item_a").alias("site_a"),
        col("item_b").alias("site_b"),
        col("together").alias("shared"),
        col("count_a").alias("vacancies_a"),
        col("count_b").alias("vacancies_b"),
        (col("together") / (col("count_a") + col("count_b") - col("together"))).alias(
            "jaccard"
        ),
    )


def exclusive_urls_by_search(scraped: DataFrame) -> DataFrame:
    """Count the URLs unique to each search, which would be lost if that search were removed."""
    url_counts = scraped.groupBy("job_url", *SEARCH_KEY).agg(
        count("*").alias("results")
    )
    url_counts = url_counts.withColumn(
        "finders", count("job_url").over(Window.partitionBy("job_url"))
    )
    totals = url_counts.groupBy(*SEARCH_KEY).agg(
        F.sum("results").alias("results"),
        count("job_url").alias("urls"),
        count_if(col("finders") == 1).alias("exclusive_urls"),
    )
    return totals.withColumn("exclusive_share", try_divide("exclusive_urls", "urls"))


def search_gaps(scraped: DataFrame) -> DataFrame:
    """Find runs of consecutive days with no rows for each search, within the date range of `scraped`."""
    active_days = materialise(
        scraped.select(*SEARCH_KEY, to_date("scraped_at").alias("day")).distinct()
    )
    start_sentinel = active_days.agg(date_sub(F.min("day"), 1)).scalar()
    end_sentinel = active_days.agg(date_add(F.max("day"), 1)).scalar()
    padded_days = active_days.union(
        active_days.select(*SEARCH_KEY).distinct().withColumn("day", end_sentinel)
    )
    lagged = padded_days.withColumn(
        "previous", lag("day").over(Window.partitionBy(*SEARCH_KEY).orderBy("day"))
    )
    first_day = date_add(coalesce("previous", start_sentinel), 1)
    last_day = date_sub("day", 1)
    return lagged.select(
        *SEARCH_KEY,
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        datediff("day", first_day).alias("day_count"),
    ).filter(col("day_count") > 0)
