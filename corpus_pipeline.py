"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Every stage takes (spark, docs, sf_dir). The two filter stages train on the labelled documents in
the data directory ``sf_dir`` and then score the input documents.

All stages process texts without truncation, treat null text as empty, and return no rows for empty
input. The first three pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from serialis.llm.jaccard import drop_near_duplicates
from serialis.llm.jobs import END_OF_DOCUMENT_ID, TRAINING_TOKENIZER_FILE
from serialis.llm.packing import pack_documents
from serialis.llm.quality import QUALITY_THRESHOLD, quality_score, train_quality_model
from serialis.llm.tables import read_corpus, read_labels
from serialis.llm.tokenizing import Encoder, resolve_tokenizer_path
from serialis.llm.toxicity import TOXICITY_THRESHOLD, assess_toxicity, learn_lexicon
from serialis.sources.workspace import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose lexicon-based toxicity score is below the threshold.

    Rows are scored on text only, so null ids, duplicates and empty texts are not filtered out.
    """
    lexicon = learn_lexicon(
        read_corpus(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    return docs.where(assess_toxicity("text", lexicon)["score"] < TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose boosted-tree quality score meets the threshold.

    Rows are scored on text only, even if it is empty, so duplicates are all kept or all dropped.
    """
    model = train_quality_model(
        read_corpus(spark, sf_dir), read_labels(spark, sf_dir, "quality")
    )
    return docs.where(quality_score("text", model) >= QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Duplicate rows are reduced to one. Rows with empty text or a null id never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences that each preserve the corpus's source distribution.

    All rows are packed, including duplicates and rows with a null id. An empty text yields a single
    end-of-document token.
    """
    return pack_documents(
        docs,
        Encoder(resolve_tokenizer_path(TRAINING_TOKENIZER_FILE)),
        END_OF_DOCUMENT_ID,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
