import random
import struct
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from serialis.llm.lattice import UNITS_PER_NAT, Vocabulary
from serialis.llm.segmentation import alternative_ids, decode_pieces, encode_pieces
from serialis.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import make_df, read_dicts

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(resolve_tokenizer_path(MODEL_FILE), follow_merges=False)


@pytest.fixture(scope="module")
def merging():
    return Vocabulary(resolve_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(MODEL_FILE)))


def best_scores(text, vocabulary, processor, n_best):
    """Return the top `n_best` path scores, keeping that many at each character of the full text."""
    text = f" {text}".replace(" ", "▁")
    top_scores = [[0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(end - 16, 0), end):
            piece_ids = [processor.piece_to_id(text[start:end])]
            if piece_ids == [processor.unk_id()]:
                piece_ids = [
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[start].encode()
                ]
                piece_ids *= end - start == 1
            candidates += [
                score + vocabulary.scores[piece_ids].sum()
                for score in top_scores[start]
                if piece_ids
            ]
        top_scores.append(sorted(candidates, reverse=True)[:n_best])
    return top_scores[-1]


def compute_segmentations(spark, texts, vocabulary, n_best):
    encoded_df = make_documents_df(spark, texts).select(
        encode_pieces("text", vocabulary, n_best).alias("all")
    )
    alternative_paths = F.transform(
        "alternatives", lambda alternative: alternative_ids(F.col("ids"), alternative)
    )
    paths = F.array_prepend(alternative_paths, F.col("ids"))
    scores = F.array_prepend("alternatives.score", F.col("score"))
    return encoded_df.select("all.*").select(
        paths.alias("paths"), scores.alias("scores")
    )


@pytest.mark.parametrize("most", [1, 4, 12])
def test_n_best_paths_match_full_lattice_search(spark, vocabulary, library, most):
    rng = random.Random(6)
    texts = ["a", "😀", "a" * 60, "the the the the", " x   y ", "Größe 漢字\nПривет"]
    texts += [generate_text(seed, rng.randrange(1, 30)) for seed in range(60)]
    rows = compute_segmentations(spark, texts, vocabulary, most).collect()
    for text, (paths, scores) in zip(texts, rows):
        expected = best_scores(text, vocabulary, library, most)
        assert [score * UNITS_PER_NAT for score in scores] == expected
        assert [vocabulary.scores[path].sum() for path in paths] == expected
        assert len({tuple(path) for path in paths}) == len(paths)
        assert set(library.decode(paths)) == {text}


def test_bpe_ids_match_sentencepiece(spark, merging, library, sample_dir):
    rng = random.Random(4)
    texts = [row["text"] for row in read_dicts(sample_dir, "documents")]
    texts += ["", "😀", "Größe 漢字\nПривет", "<s> <0x41>", "a" * 5001, "the" * 700]
    texts += [f"x{char * size}y" for char in " =-." for size in range(1, 70)]
    texts += ["".join(rng.choices("aeinrst", k=size)) for size in range(1, 300)]
    rows = compute_segmentations(spark, texts, merging, 1).collect()
    assert [row.paths for row in rows] == [[ids] for ids in library.encode(texts)]
    assert {row.scores[0] for row in rows} == {0}


def test_alternatives_are_lowest_cost_deviations_from_bpe_path(spark, merging, library):
    def enumerate_paths(text):
        if not text:
            yield []
        for size in range(1, len(text) + 1):
            if (piece_id := library.piece_to_id(text[:size])) != library.unk_id():
                yield from ([piece_id, *rest] for rest in enumerate_paths(text[size:]))

    def with_end_offsets(path):
        return set(zip(accumulate(map(len, library.id_to_piece(path))), path))

    def score_path(path, text):
        deviations = with_end_offsets(path) - with_end_offsets(library.encode(text))
        return (
            sum(merging.scores[piece_id] for _, piece_id in deviations) / UNITS_PER_NAT
        )

    texts = [
        "a",
        "aaaaaaaa",
        "the the",
        *(generate_text(seed, 9)[:12] for seed in range(30)),
    ]
    for text, (paths, scores) in zip(
        texts, compute_segmentations(spark, texts, merging, 6).collect()
    ):
        all_paths = enumerate_paths(f" {text}".replace(" ", "▁"))
        assert (
            scores
            == sorted((score_path(path, text) for path in all_paths), reverse=True)[:6]
        )
        assert scores == [score_path(path, text) for path in paths]
        assert len({tuple(path) for path in paths}) == len(paths)


@pytest.mark.parametrize("kind", ["vocabulary", "merging"])
def test_segmentations_of_edge_case_texts_round_trip(spark, request, kind):
    vocabulary = request.getfixturevalue(kind)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " lead",
        "<s> <0x41>",
        generate_text(1, 100_000),
    ]
    segmentations_df = compute_segmentations(spark, texts, vocabulary, 3)
    decoded_cols = [
        decode_pieces(F.element_at("paths", position), vocabulary)
        for position in (1, -1)
    ]
    rows = segmentations_df.select("paths", *decoded_cols).collect()
    assert [row[1:] for row in rows] == [(text or "",) * 2 for text in texts]
    assert rows[0].paths == [[]] and rows[:8] == rows[8:16]


def build_unigram_model():
    """Return a serialized synthetic unigram model with the default normalizer and no byte pieces."""
    rng = random.Random(9)
    text = generate_text(9, 400).replace(" ", "▁")
    pieces = {
        text[start : start + size] for start in range(len(text)) for size in range(1, 5)
    }
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )

    def serialize_piece(piece, score, piece_type):
        fields = b"\n%c%s\x15%s\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\n%c%s" % (len(fields), fields)

    entries = [
        serialize_piece(piece.encode(), rng.randrange(-12_000, -2_000) / 1024, 1)
        for piece in sorted(pieces)
    ]
    return b"".join(
        [serialize_piece(b"<unk>", 0, 2), *entries, normalizer.serialized_model_proto()]
    )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    (tmp_path / "model").write_bytes(build_unigram_model())
    vocabulary = Vocabulary(tmp_path / "model")
    processor = SentencePieceProcessor(f"{tmp_path}/model")
    texts = [*EDGE_CASE_TEXTS[2:6], "漢字", "ｂａｄｅ"]
    texts += [
        f" {generate_text(seed, 9)}\r\n\n{generate_text(-seed, seed)}漢字😀ba\u00a0 ZZ de "
        for seed in range(40)
    ]

    def score_paths(paths):
        return [vocabulary.scores[path].sum() for path in paths]

    for text, (paths, _) in zip(
        texts, compute_segmentations(spark, texts, vocabulary, 5).collect()
    ):
        expected_scores = score_paths(processor.nbest_encode_as_ids(text, 5))
        assert score_paths(paths) == expected_scores
        assert (
            processor.encode(text) in paths[: expected_scores.count(expected_scores[0])]
        )
        assert len(set(map(processor.decode, paths))) == 1


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(
    spark, vocabulary, library
):
    valid_ids = [1, *library.encode("Two  words, 😀"), 2]
    id_lists = [valid_ids, None, [], [None, -1, 10**6], [library.piece_to_id("<0xFF>")]]
    ids_df = make_df(spark, "ids array<int>", [(ids,) for ids in id_lists])
    texts = [
        row[0] for row in ids_df.select(decode_pieces("ids", vocabulary)).collect()
    ]
    assert texts == [library.decode(valid_ids), "", "", "⁇  ⁇  ⁇ ", "\ufffd"]


def test_bpe_handles_batch_of_empty_texts(spark, merging):
    rows = compute_segmentations(spark, [None, ""], merging, 4).collect()
    assert [row.paths for row in rows] == [[[]], [[]]]


def test_empty_input_returns_no_segmentations(spark, vocabulary):
    assert compute_segmentations(spark, [], vocabulary, 4).collect() == []
