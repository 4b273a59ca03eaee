"""Build the technology dictionary and extract its terms from descriptions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, desc, length, lit, lower, when

from hiremill.functions.tokens import is_phrase, mentioned_terms
from hiremill.schema import require_columns
from hiremill.sources.tables import SCHEMAS, create_literal_table

DEFAULT_SIZE = 200

# Languages that are always included, although they look like stop words.
ALWAYS_INCLUDED_TERMS = ("go", "r")

# In-demand skills that have no forum tag. They are added to the dictionary when phrase matching is enabled.
COMMON_PHRASES = ("ci/cd",)

# Popular tags that are too generic to say anything about a job.
NOISE_WORDS = (
    "android",
    "api",
    "array",
    "automation",
    "clean",
    "code",
    "deployment",
    "documentation",
    "facebook",
    "function",
    "ios",
    "join",
    "json",
    "linux",
    "list",
    "move",
    "object",
    "performance",
    "rest",
    "security",
    "string",
    "testing",
    "validation",
    "variables",
    "version-control",
    "windows",
    "work",
)

# Common words that are also tags but are missing from Spark's default stop word lists.
EXTRA_STOP_WORDS = {
    "es": ("final", "solo", "total"),
    "en": ("call", "get", "less", "name", "next", "show", "top"),
}

# Terms up to this length can also be common words or initials, so they are matched case-sensitively.
SHORT_TERM_LENGTH = 2


def default_skip_words(spark: SparkSession) -> DataFrame:
    """Build the default `skip_words` table from the noise words and the Spanish and English stop words."""
    words_by_kind = {
        "noise": NOISE_WORDS,
        "es": [
            *StopWordsRemover.loadDefaultStopWords("spanish"),
            *EXTRA_STOP_WORDS["es"],
        ],
        "en": [
            *StopWordsRemover.loadDefaultStopWords("english"),
            *EXTRA_STOP_WORDS["en"],
        ],
    }
    return create_literal_table(
        spark,
        [(word, kind) for kind in words_by_kind for word in words_by_kind[kind]],
        SCHEMAS["skip_words"],
    )


def classify_candidates(
    tags: DataFrame, skip_words: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Classify the `size` most popular tags and the always-included terms as active or inactive, with the reason."""
    top_tags = tags.orderBy(desc("popularity"), "name").limit(size)
    term_sources = (
        top_tags.select(lower("name").alias("term"), lit("tag").alias("vote"))
        .union(
            create_literal_table(
                tags.sparkSession,
                [(term, "tag") for term in ALWAYS_INCLUDED_TERMS],
                "term string, vote string",
            )
        )
        .union(
            skip_words.select(
                "word", when(col("kind") == "noise", "noise").otherwise("stop_word")
            )
        )
    )
    term_flags = term_sources.groupBy("term").agg(
        *(
            bool_or(col("vote") == source).alias(source)
            for source in ("tag", "noise", "stop_word")
        )
    )
    status = (
        when(col("term").isin(*ALWAYS_INCLUDED_TERMS), "exception")
        .when(col("noise"), "noise")
        .when(col("stop_word"), "stop_word")
        .otherwise("tag")
    )
    is_active = status.isin("exception", "tag")
    match_mode = when(length("term") <= SHORT_TERM_LENGTH, "exact").otherwise(
        "ignore_case"
    )
    return term_flags.filter("tag").select(
        "term",
        status.alias("status"),
        is_active.alias("active"),
        when(is_active, match_mode).alias("match_mode"),
    )


@dataclass(frozen=True)
class TechDictionary:
    """The active terms. There are at most `size` + 2, so they are serialised with each task and need no join."""

    terms: frozenset[str]
    exact_case: frozenset[str] = frozenset()
    phrases: frozenset[str] = frozenset()

    @classmethod
    def build(
        cls,
        tags: DataFrame,
        skip_words: DataFrame,
        size: int = DEFAULT_SIZE,
        exact_short_terms: bool = True,
    ) -> "TechDictionary":
        """Build the dictionary from the active candidate terms.

        Disabling `exact_short_terms` also matches 'Go' and 'C#', but adds false positives like 'Go ahead' and 'Plan C'.
        """
        active_rows = (
            classify_candidates(tags, skip_words, size).filter("active").collect()
        )
        exact_case = (
            row.term
            for row in active_rows
            if exact_short_terms and row.match_mode == "exact"
        )
        return cls(frozenset(row.term for row in active_rows), frozenset(exact_case))

    def with_phrases(
        self, extra_terms: Collection[str] = COMMON_PHRASES
    ) -> "TechDictionary":
        """Return a copy with `extra_terms` added and phrase matching enabled, so `sql-server` also matches 'SQL Server'."""
        new_terms = {term.lower() for term in extra_terms if term} - self.terms
        terms = self.terms | new_terms
        exact_case = self.exact_case | {
            term for term in new_terms if len(term) <= SHORT_TERM_LENGTH
        }
        phrases = frozenset(
            term for term in terms if len(term) > SHORT_TERM_LENGTH and is_phrase(term)
        )
        return TechDictionary(terms, exact_case, phrases)

    def mentions(self, text: Column) -> Column:
        """Return the sorted distinct terms in `text`, or null if there are none."""
        return mentioned_terms(text, self.terms, self.exact_case, self.phrases)

    def extract(self, postings: DataFrame) -> DataFrame:
        """Replace `description` with the array column `technologies`, without a shuffle.

        Filter the postings first: Spark will not push a later filter down past this step.
        """
        require_columns(postings, "description", purpose="Technology extraction")
        return postings.withColumn(
            "description", self.mentions(col("description"))
        ).withColumnRenamed("description", "technologies")
