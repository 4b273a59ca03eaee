"""Data quality checks for rows that the other jobs' strict rules miss, fail to deduplicate or leave stale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collate,
    count,
    count_if,
    desc,
    explode,
    row_number,
    struct,
    translate,
    trim,
)

from hiremill.functions.tokens import mentioned_terms
from hiremill.functions.values import has_valid_values
from hiremill.operators.cleaning import flag_bad_dates
from hiremill.operators.dictionary import TechDictionary
from hiremill.operators.geo import resolve_locations
from hiremill.schema import VACANCY_KEY


def case_sensitive_undercount(
    postings: DataFrame, dictionary: TechDictionary
) -> DataFrame:
    """Compare exact-case and case-insensitive posting counts for each case-sensitive term."""
    terms = dictionary.exact_case
    text = col("description")
    matches = postings.select(
        mentioned_terms(text, terms, terms), mentioned_terms(text, terms)
    ).toDF("exact", "loose")
    return (
        matches.select("exact", explode("loose").alias("term"))
        .groupBy("term")
        .agg(
            count_if(array_contains("exact", col("term"))).alias("postings"),
            count("*").alias("any_case"),
        )
        .withColumn("missed_share", 1 - col("postings") / col("any_case"))
    )


def spelling_variants(postings: DataFrame) -> DataFrame:
    """Find duplicate vacancies whose keys differ only in case, leading or trailing spaces, or Unicode form.

    Each result uses the spelling of its lowest `row_id` and includes `spellings` and `sightings` counts.
    """
    valid_postings = postings.filter(has_valid_values(*VACANCY_KEY))
    variants = valid_postings.groupBy(*VACANCY_KEY).agg(
        F.min("row_id").alias("row_id"), count("*").alias("sightings")
    )
    vacancies = variants.groupBy(
        *(collate(trim(name), "UNICODE_CI") for name in VACANCY_KEY)
    ).agg(
        F.min(struct("row_id", *VACANCY_KEY)).alias("first"),
        count("*").alias("spellings"),
        F.sum("sightings").alias("sightings"),
    )
    return vacancies.filter(col("spellings") > 1).select(
        "first.*", "spellings", "sightings"
    )


def unparseable_date_formats(postings: DataFrame) -> DataFrame:
    """Count the `date_posted` formats that cleaning sets to null, per site, with every digit masked as 9."""
    date_mask = translate("date_posted", "012345678", "9" * 9).alias("form")
    unparseable = flag_bad_dates(postings).filter("bad_date")
    return unparseable.groupBy("site", date_mask).agg(
        count("*").alias("postings"), F.min("date_posted").alias("example")
    )


def find_stale_cache_entries(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Find cache entries that the latest geocoder response resolves to a different place. No job refreshes them."""
    resolved = resolve_locations(cache, responses).filter(col("status") == "resolved")
    new_places = resolved.select(
        "location", col("country").alias("new_country"), col("city").alias("new_city")
    )
    joined = cache.select("location", "country", "city").join(new_places, "location")
    return joined.filter(
        (col("country") != col("new_country")) | (col("city") != col("new_city"))
    )


def phrase_undercount(postings: DataFrame, dictionary: TechDictionary) -> DataFrame:
    """Find terms that single-token matching undercounts, such as CI/CD, with both counts and the corrected rank."""
    text = col("description")
    phrase_dictionary = dictionary.with_phrases()
    matches = postings.select(
        dictionary.mentions(text).alias("as_tokens"),
        phrase_dictionary.mentions(text).alias("all"),
    )
    by_term = matches.withColumn("term", explode("all")).groupBy("term")
    counts = by_term.agg(
        count("*").alias("postings"),
        count_if(array_contains("as_tokens", col("term"))).alias("token_postings"),
    )
    ranked = counts.withColumn(
        "ranking", row_number().over(Window.orderBy(desc("postings"), "term"))
    )
    return ranked.filter(col("postings") > col("token_postings"))
