"""Tests for text parsing, layout and chunking. All texts and corrupted bytes are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_intersect, col, transform

from doclake.functions import layout, text
from doclake.functions.chunks import ChunkSize, split_into_chunks
from doclake.functions.files import extension
from doclake.functions.labels import clean_unit
from doclake.operators import extraction
from doclake.queries.catalog import get_all_queries
from doclake.queries.restated import build_sql
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
    write_snapshot,
)

INTRO = "INTRODUCTION"
# Input text, followed by the expected page count, character count, title, language and sections.
DOCUMENTS = [
    ("TITLE\nhello world", 1, 17, "TITLE", "en", [("TITLE", "hello world")]),
    (
        "NORMA\fALCANCE\nTexto para uso",
        2,
        28,
        "NORMA",
        "es",
        [("ALCANCE", "Texto para uso")],
    ),
    ("", 1, 0, "f.txt", "en", [(INTRO, "")]),
    (" \f\t\f\n", 1, 0, "f.txt", "en", [(INTRO, "")]),
    ("a\f\f b ", 2, 3, "a", "en", [(INTRO, "a\nb")]),
    (
        "A\nx\nB\nC\nz\nD",
        1,
        11,
        "A",
        "en",
        [("A", "x"), ("B", ""), ("C", "z"), ("D", "")],
    ),
    ("A\n\nB\fC", 2, 6, "A", "en", [(INTRO, "A\n\nB\nC")]),
    (
        "x\nISO-27001\n2024\n## Aim",
        1,
        23,
        "x",
        "en",
        [(INTRO, "x"), ("ISO-27001", "2024\n## Aim")],
    ),
    ("A\r\nb\rc", 1, 5, "A", "en", [("A", "b\nc")]),
    (
        "\xa0POLÍTICA\N{LINE SEPARATOR}texto",
        1,
        14,
        "POLÍTICA",
        "en",
        [("POLÍTICA", "texto")],
    ),
    ("x\nde\nz de, q", 1, 12, "x", "en", [(INTRO, "x\nde\nz de, q")]),
    ("El plan", 1, 7, "El plan", "es", [(INTRO, "El plan")]),
    ("A\nx\nA\n規則", 1, 8, "A", "en", [("A", "x"), ("A", "規則")]),
]


def apply_column_function(spark, function, inputs, data_type="string"):
    input_df = make_df(
        spark, f"value {data_type}", [{"value": value} for value in inputs]
    )
    return [
        row["out"]
        for row in collect_dicts(input_df.select(function("value").alias("out")))
    ]


def test_extracts_document_summary_and_sections(spark):
    files_df = make_df(
        spark,
        "number int, file_name string, content binary",
        [
            {"number": number, "file_name": "f.txt", "content": case[0].encode()}
            for number, case in enumerate(DOCUMENTS)
        ],
    )
    decoded_df = extraction.decode(files_df)
    summary_columns = (
        "number",
        "page_count",
        "char_count",
        "doc_title",
        "doc_language",
    )
    assert collect_sorted_tuples(
        extraction.with_document_summary(decoded_df), *summary_columns
    ) == [(number, *case[1:5]) for number, case in enumerate(DOCUMENTS)]
    section_columns = ("number", "section_id", "section_title", "section_text")
    assert collect_sorted_tuples(extraction.sections(decoded_df), *section_columns) == [
        (number, f"sec_00{order}", *expected)
        for number, case in enumerate(DOCUMENTS)
        for order, expected in enumerate(case[5], start=1)
    ]


def test_whitespace_and_line_breaks_match_python_for_all_bmp_characters(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    assert apply_column_function(spark, text.is_filled, characters) == [
        not c.isspace() for c in characters
    ]
    samples = [f"a{character}b" for character in characters]
    assert apply_column_function(spark, text.lines, samples) == [
        sample.splitlines() for sample in samples
    ]


def test_decode_matches_strict_utf8_decoding(spark):
    rng = random.Random(1)
    boundary_bytes = (
        b"\x00a\x7f\x80\x8f\x90\x9f\xa0\xbf\xc0\xc1\xc2\xdf\xe0\xed\xef\xf0\xf4\xf5\xff"
    )
    contents = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(0, 4))) for _ in range(50_000)
    ]
    expected = [
        c.decode() if c.decode(errors="ignore").encode() == c else None
        for c in contents
    ]
    assert apply_column_function(spark, text.decode, contents, "binary") == expected


@pytest.fixture(scope="module")
def jumbled_files(spark, tmp_path_factory):
    rng = random.Random(6)
    fragments = [
        *"\n\n\n\r\f\v\x1c\x1f\x85 \t\xa0|.:-•1AÑǅaé規𝐀📄",
        "2.1 ",
        "must",
        "Rev",
        "signed by",
        "/s/",
    ]
    files = [
        {
            "file_name": str(n),
            "content": "".join(rng.choices(fragments, k=n % 40)).encode(),
        }
        for n in range(4_000)
    ]
    return write_snapshot(tmp_path_factory.mktemp("jumbled"), {"landing_files": files})


@pytest.mark.parametrize(
    "query",
    [
        "chunk_sections",
        "extract_sections",
        "extraction_quality",
        "heading_outline",
        "page_diagnostics",
        "section_structure",
        "version_labels",
    ],
)
def test_query_matches_reference_sql_on_random_text(spark, jumbled_files, query):
    actual = get_all_queries()[query](spark, str(jumbled_files)).toArrow()
    assert_same_rows(actual, run_duckdb_sql(jumbled_files, build_sql(query)))


def test_heading_detection_uses_unicode_case_rules(spark):
    lines = [
        "1. SCOPE",
        "A",
        "ΣΚΟΠΟΣ",
        "𝐀",
        "Ⅳ 規",
        "2024",
        "規則",
        "Ⅳ",
        "Nº 1",
        "ǅ A",
        "STRAßE",
    ]
    assert (
        apply_column_function(spark, layout.is_heading, lines)
        == [True] * 5 + [False] * 6
    )


def test_terms_are_tokenized_before_lowercasing(spark):
    actual = apply_column_function(spark, text.terms, ["İZ_x½ ΟΔΟΣ.Α", "—", None])
    assert actual == [["İZ".lower(), "x½", "οδος", "α"], [], []]


def test_unit_matching_is_case_insensitive_for_ascii_only(spark):
    homoglyph_unit = "ris\N{KELVIN SIGN}"
    assert apply_column_function(
        spark, clean_unit, [" rISK ", homoglyph_unit, " "]
    ) == ["Risk", homoglyph_unit, None]


def test_extension_is_the_last_suffix(spark):
    names = ["a.TXT", "a.tar.gz", "README", ".env", "a.", ".a.md"]
    assert apply_column_function(spark, extension, names) == [
        "txt",
        "gz",
        "",
        "",
        "",
        "md",
    ]


@pytest.mark.parametrize("size", [ChunkSize(1, 0), ChunkSize(4, 2), ChunkSize(7, 1)])
def test_chunks_are_exact_slices_covering_all_tokens(spark, size):
    rng = random.Random(2)
    texts = [
        "".join(
            f"📄{n}" + rng.choice([" ", "\n", "\xa0\t"]) for n in range(count)
        ).strip()
        for count in range(25)
    ]
    for source_text, chunks in zip(
        texts,
        apply_column_function(
            spark, lambda value: split_into_chunks(value, size), texts
        ),
    ):
        tokens = source_text.split()
        starts = range(0, max(len(tokens) - size.overlap, bool(tokens)), size.stride)
        assert [c["chunk_text"].split() for c in chunks] == [
            tokens[s:][: size.tokens] for s in starts
        ]
        for chunk in chunks:
            assert (
                source_text[chunk["start_char_offset"] : chunk["end_char_offset"]]
                == chunk["chunk_text"]
            )
            assert chunk["token_count"] == len(chunk["chunk_text"].split())


def test_chunk_size_rejects_excessive_overlap():
    with pytest.raises(ValueError):
        ChunkSize(10, 6)


@pytest.mark.parametrize("further_terms", [0, 100])
def test_count_matching_terms_equals_array_intersect_size(spark, further_terms):
    rng = random.Random(0)
    fragments = [
        *"abAB1 .'-_\n",
        "Σ",
        "ς",
        "Α",
        "İ",
        "ß",
        "é",
        "e\u0301",
        "\u212a",
        "𐐀",
        "🙂",
        "²",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    padding = "".join(f" w{n}" for n in range(further_terms))
    rows = [
        {
            "question": (base_text := make_random_text()) + padding,
            "texts": [
                make_random_text(),
                None,
                base_text + make_random_text(),
                base_text,
            ],
        }
        for _ in range(2_000)
    ]
    question_terms = array_distinct(text.terms("question"))
    counts_df = make_df(spark, "question string, texts array<string>", rows).select(
        text.count_matching_terms(question_terms, col("texts")).alias("found"),
        transform(
            "texts", lambda x: F.size(array_intersect(question_terms, text.terms(x)))
        ),
    )
    actual, expected = zip(*(row.values() for row in collect_dicts(counts_df)))
    assert actual == expected
    assert sum(map(sum, actual)) > 2_000
