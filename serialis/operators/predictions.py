"""Predict values missing from the sources: areas, fees and quartiles.

Each job holds out a deterministic fifth of the labelled rows and predicts those as well, flagged as
``held_out``, so that its accuracy can be measured from its own output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.conditions import QUARTILES
from serialis.functions.identifiers import linkable_issns
from serialis.functions.text import fold, is_yes_or_no, list_items, null_to_empty_string
from serialis.operators.journals import get_first_rows, with_journal_ids
from serialis.operators.keyed import skew_join
from serialis.operators.naive_bayes import NaiveBayes
from serialis.operators.records import usable
from serialis.operators.subjects import build_area_index, best_match
from serialis.sources.workspace import materialize

HOLDOUT_MODULUS = 5

# A title word counts towards an area only if it makes that area 25% more likely than the baseline.
_MIN_WORD_LIFT = 1.25
# Chinese is written without spaces, so each character is treated as a token.
_TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
# Cap the sibling count, since a mean over more quartiles than this is no more informative.
_MAX_SIBLING_COUNT = 3


def _in_holdout(id_col: str) -> Column:
    return F.col(id_col) % HOLDOUT_MODULUS == 0


def _encode_features(**features: Column) -> Column:
    return F.array(
        *[F.concat_ws("=", F.lit(name), value) for name, value in features.items()]
    )


def _log2_bucket(column: str) -> Column:
    return F.floor(F.log2(F.col(column).cast("double") + 1))


def _train_test_split(journals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split journals into training rows and rows to predict (held out or with null ``labels``)."""
    examples = materialize(
        journals.select("journal_ids", "row_id", "features", "labels")
    )
    is_labelled = F.isnotnull("labels")
    is_training = is_labelled & ~_in_holdout("row_id")
    return examples.where(is_training), examples.where(~is_training).withColumn(
        "held_out", is_labelled
    )


def predict_areas(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Predict an area for each journal that no ranking covers, from the words in its title."""
    index = build_area_index(usable(records)).withColumnRenamed("area_keys", "labels")
    titles = get_first_rows(listing, "title").drop("source_no")
    journals = best_match(titles, index, keep_unmatched=True)
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("title"), F.lit(_TOKEN_PATTERN), 0)
    )
    training_set, prediction_set = _train_test_split(
        journals.withColumn("features", tokens)
    )
    model = NaiveBayes.fit(training_set, _MIN_WORD_LIFT)
    return model.predict(prediction_set, ["journal_ids", "held_out"], "predicted_area")


def predict_fees(raw_rows: DataFrame) -> DataFrame:
    """Predict from raw rows the probability that a journal with unknown ``apc`` charges authors."""
    input_cols = (
        "publisher",
        "license",
        "seal",
        "languages",
        "article_count",
        "review_weeks",
        "apc",
    )
    features = _encode_features(
        publisher=fold("publisher"),
        license=fold("license"),
        seal=fold("seal"),
        language=F.get(list_items(F.lower(null_to_empty_string("languages"))), 0),
        articles=_log2_bucket("article_count"),
        weeks=_log2_bucket("review_weeks"),
    )
    labels = F.when(is_yes_or_no("apc"), F.array(F.lower("apc")))
    journals = get_first_rows(with_journal_ids(raw_rows), *input_cols)
    training_set, prediction_set = _train_test_split(
        journals.withColumns({"features": features, "labels": labels})
    )
    model = NaiveBayes.fit(training_set)
    return model.probability(
        prediction_set, ["journal_ids", "held_out"], "yes", "apc_probability"
    )


def _extract_ranked_entries(records: DataFrame) -> DataFrame:
    """Return the named category entries; ``rank`` is 1 to 4 for training rows and null otherwise.

    Records belong to the same ``journal`` if they have the same smallest ISSN.
    """
    smallest_issn = F.array_min(linkable_issns("identifiers"))
    rank = F.nullif(
        F.array_position(F.lit(list(QUARTILES)), F.col("entry.quartile")), F.lit(0)
    )
    is_held_out = rank.isNotNull() & (F.col("cat_pos") == 0) & _in_holdout("record_id")
    return (
        records.withColumn(
            "journal", F.coalesce(smallest_issn, F.col("record_id").cast("string"))
        )
        .select(
            "record_id", "journal", F.posexplode("categories").alias("cat_pos", "entry")
        )
        .where(F.isnotnull("entry.id"))
        .select(
            "record_id",
            "cat_pos",
            "journal",
            F.col("entry.id").alias("category"),
            is_held_out.alias("held_out"),
            (is_held_out | F.isnull("entry.quartile")).alias("is_open"),
            F.when(~is_held_out, rank).alias("rank"),
        )
    )


def _with_sibling_rank_features(entries: DataFrame) -> DataFrame:
    """Add the mean of the journal's other ranks, rounded to 0.5, and their capped count."""
    totals = entries.groupBy("journal").agg(
        F.count("rank").alias("ranks"), F.sum("rank").alias("rank_sum")
    )
    sibling_count = F.col("ranks") - F.isnotnull("rank").cast("int")
    sibling_mean = F.try_divide(
        F.col("rank_sum") - F.coalesce("rank", F.lit(0)), sibling_count
    )
    capped_count = F.least(sibling_count, F.lit(_MAX_SIBLING_COUNT))
    sibling_feature = F.concat_ws(" of ", F.rint(2 * sibling_mean) / 2, capped_count)
    return skew_join(entries, totals, ["journal"]).withColumn(
        "standing", sibling_feature
    )


def impute_quartiles(records: DataFrame) -> DataFrame:
    """Predict each missing quartile from its category and the journal's other quartiles."""
    keys = ["record_id", "cat_pos", "category", "held_out"]
    features = _encode_features(
        category=fold("category"), standing=F.col("standing")
    ).alias("features")
    entries = _with_sibling_rank_features(_extract_ranked_entries(records))
    examples = materialize(entries.select(*keys, "is_open", "rank", features))
    labels = F.array(F.concat(F.lit("Q"), "rank"))
    model = NaiveBayes.fit(examples.dropna(subset="rank").withColumn("labels", labels))
    predictions = model.predict(examples.where("is_open"), keys, "predicted_quartile")
    return predictions.fillna({"predicted_quartile": QUARTILES[-1]})
