"""Predefined jobs with the signature ``job(spark, data_dir)`` over a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.llm.embeddings import group_near_duplicate_vectors
from serialis.llm.jaccard import jaccard_groups
from serialis.llm.lattice import Vocabulary
from serialis.llm.licenses import scan_licenses
from serialis.llm.packing import pack_documents
from serialis.llm.quality import QUALITY_THRESHOLD, quality_score, train_quality_model
from serialis.llm.secret_scan import PATTERNS, TAGGED_KIND, find_secrets, train_tagger
from serialis.llm.segmentation import encode_pieces
from serialis.llm.tables import read_corpus, read_labels
from serialis.llm.tokenizing import Encoder, resolve_tokenizer_path
from serialis.llm.toxicity import TOXICITY_THRESHOLD, assess_toxicity, learn_lexicon
from serialis.llm.warc import WarcCollection
from serialis.plans.inputs import resolve_target_path

TRAINING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _prediction(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word trigram sets have a Jaccard similarity of at least 0.9."""
    return jaccard_groups(read_corpus(spark, data_dir), shingle_words=3, threshold=0.9)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a lexicon learned with a third of the labels held out."""
    documents = read_corpus(spark, data_dir)
    is_held_out = _is_in_fold(1, 3)
    lexicon = learn_lexicon(
        documents, read_labels(spark, data_dir, "toxic").where(~is_held_out)
    )
    scored = documents.select("doc_id", assess_toxicity("text", lexicon).alias("found"))
    return scored.select("doc_id", "found.*").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _prediction(TOXICITY_THRESHOLD),
        F.size("matches").alias("n_matches"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality with a tree model trained with a fifth of labels held out."""
    documents = read_corpus(spark, data_dir)
    is_held_out = _is_in_fold(0, 5)
    model = train_quality_model(
        documents, read_labels(spark, data_dir, "quality").where(~is_held_out)
    )
    scored = documents.select("doc_id", quality_score("text", model).alias("score"))
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", _prediction(QUALITY_THRESHOLD)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    collection = WarcCollection(spark, resolve_target_path(spark, target))
    collection.write(read_corpus(spark, data_dir, "pages"))
    return collection.read().select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents using the corpus's own source mixture and return chunks with checksums."""
    encoder = Encoder(resolve_tokenizer_path(TRAINING_TOKENIZER_FILE, tokenizer_dir))
    return pack_documents(
        read_corpus(spark, data_dir), encoder, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings by cosine similarity and flag the one to keep from each group."""
    return group_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all documents with the licenses they mention."""
    return scan_licenses(read_corpus(spark, data_dir))


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids, three next-best segmentations and a round-trip check."""
    vocabulary = Vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    encoding = encode_pieces("text", vocabulary).alias("found")
    encoded = read_corpus(spark, data_dir).select("doc_id", encoding)
    return encoded.select(
        "doc_id", F.size("found.ids").cast("bigint").alias("n_pieces"), "found.*"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with a digest of those matched by the fixed patterns.

    ``n_tagged`` counts the spans found only by the tagger, and ``n_confirmed`` counts the pattern
    matches that the tagger also found.
    """

    def count_spans(condition: str) -> Column:
        return F.expr(f"bigint(size(filter(spans, span -> {condition})))")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    documents = read_corpus(spark, data_dir)
    scanned = documents.select(
        "doc_id", find_secrets("text", train_tagger(documents)).alias("spans")
    )
    pattern_spans = F.filter("spans", lambda span: span.kind != TAGGED_KIND)
    return scanned.select(
        "doc_id",
        *(count_spans(f"span.kind = '{kind}'").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(f"span.kind = '{TAGGED_KIND}'").alias("n_tagged"),
        count_spans(f"span.kind != '{TAGGED_KIND}' AND span.is_tagged").alias(
            "n_confirmed"
        ),
    )
