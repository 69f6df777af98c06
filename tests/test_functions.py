"""Test the column functions against Python's JSON, CSV and URL libraries on generated text."""

import csv
import io
import itertools
import json
from datetime import UTC, datetime
from urllib.parse import quote_plus, unquote

import regex
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, transform

from placemart.functions import csv_text, json_text, paths, text, times
from tests.brute_force import values
from tests.support import create_df, collect_dicts

SPECIAL_CHARS = '"\\{}[]~:,/ \n\t\x00\x1fu07bDé😀-.1'
NUMBER_PARTS = (("", "-"), ("0", "40", "9" * 25), ("", ".0", ".50"), ("", "e2", "E-07"))
NUMBERS = [
    values.NumberLiteral("".join(parts)) for parts in itertools.product(*NUMBER_PARTS)
]
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.text(SPECIAL_CHARS, max_size=6),
    st.sampled_from(NUMBERS),
)
NAMES = st.sampled_from("ab") | st.text(SPECIAL_CHARS, max_size=3)
FLAT_OBJECTS = st.lists(st.tuples(NAMES, SCALARS), max_size=2).map(dict)
MEMBERS = st.one_of(SCALARS, FLAT_OBJECTS, st.lists(SCALARS | FLAT_OBJECTS, max_size=3))
OBJECTS = st.lists(st.tuples(NAMES, MEMBERS), max_size=4).map(dict)
# A Spark job per example is slow, so each example is a whole batch of cases.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def batch_strategy(case_strategy, size=150):
    return st.lists(case_strategy, min_size=size, max_size=size)


def evaluate(spark, function, inputs, data_type="string"):
    df = create_df(spark, f"number int, value {data_type}", enumerate(inputs))
    results = collect_dicts(df.select("number", function(col("value")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["number"])]


def spaced_and_escaped(value) -> str:
    """Serialize a value as JSON with extra whitespace and every string character Unicode-escaped."""
    if isinstance(value, dict):
        members = (
            f"{spaced_and_escaped(name)}\t: {spaced_and_escaped(item)}"
            for name, item in value.items()
        )
        return "{\n" + " ,".join(members) + " }"
    if isinstance(value, list):
        return "[ " + ",\r\n".join(map(spaced_and_escaped, value)) + " ]"
    if isinstance(value, str):
        return (
            '"'
            + "".join(
                "\\u" + unit for unit in value.encode("utf-16-be").hex(" ", 2).split()
            )
            + '"'
        )
    return values.compact(value)


@batch_settings
@given(batch_strategy(OBJECTS, 60))
def test_compact_json_and_members_are_independent_of_whitespace_and_escaping(
    spark, objects
):
    def parse_document(document):
        element = json_text.read_paths(
            json_text.mark_ambiguous_values(document), arrays=["data"]
        )["data"][0]
        return struct(
            json_text.to_compact_json(element).alias("text"),
            json_text.read_paths(element, ["a", "b.a"]).alias("m"),
        )

    documents = [
        f'{{"data":[{serialize(item)}]}}'
        for item in objects
        for serialize in (values.compact, spaced_and_escaped)
    ]
    parsed_df = create_df(
        spark, "value string", [(document,) for document in documents]
    ).select(parse_document(col("value")).alias("r"))
    actual = collect_dicts(
        parsed_df.select("r.*").select(
            "text", json_text.first_scalar("m.a", "m.b.a").alias("member")
        )
    )
    expected = [
        {
            "text": values.compact(item),
            "member": values.first(values.get_scalar_texts(item, "a b.a")),
        }
        for item in objects
    ]
    assert actual[::2] == actual[1::2] == expected


@batch_settings
@given(
    batch_strategy(
        st.lists(
            st.sampled_from(
                [*"{}[],: '", '"end"', "true", "1", "-", "NaN", "{}", "[]"]
            ),
            max_size=5,
        ).map("".join)
    )
)
def test_is_json_accepts_exactly_one_strict_value(spark, texts):
    assert evaluate(spark, json_text.is_json, texts) == [
        values.parse_json(raw_text) is not values.INVALID_JSON for raw_text in texts
    ]


def test_short_decimals_are_preserved_without_a_marker(spark):
    numbers = (
        "[" + ",".join(f"{tenths // 10}.{tenths % 10}" for tenths in range(100)) + "]"
    )
    actual = evaluate(
        spark,
        lambda value: json_text.read_paths(
            json_text.mark_ambiguous_values(value), ["a"]
        )["a"],
        [f'{{"a":{numbers}}}'],
    )
    assert actual == [numbers]


def test_tagging_distinguishes_strings_from_other_json_types(spark):
    expected_types = {
        '"4"': "string",
        "4": "number",
        "1e999": "number",
        '"true"': "string",
        "false": "boolean",
    }
    expected_types |= {
        '"{}"': "string",
        '{"a" : "b"}': "object",
        '["x"]': "array",
        "null": "null",
        '""': "string",
    }

    def get_member_type(document):
        return json_text.json_type(
            json_text.read_paths(json_text.tag_strings(document), ["a"])["a"]
        )

    assert evaluate(
        spark,
        get_member_type,
        [f'{{"z":":","a" :{member}}}' for member in expected_types],
    ) == list(expected_types.values())


def test_long_inputs_do_not_overflow_the_regex_stack(spark):
    element = json.dumps(
        {"text": '"\n😀' * 50_000, "list": [1, "a"] * 50_000, "n": 0.5},
        ensure_ascii=False,
        separators=(",", ":"),
    )

    def round_trip(document):
        return json_text.to_compact_json(
            json_text.read_paths(json_text.mark_ambiguous_values(document), ["a"])["a"]
        )

    assert evaluate(spark, round_trip, [f'{{"a":{element}}}']) == [element]
    header = '"' + 'a""' * 50_000 + '"' + "," * 50_000
    assert evaluate(
        spark, lambda value: F.size(csv_text.parse_csv_header(value)), [header]
    ) == [50_001]


@batch_settings
@given(batch_strategy(st.text('a,""\n\r \\', max_size=14)))
def test_csv_records_and_cells_match_the_csv_module(spark, texts):
    actual = evaluate(
        spark,
        lambda value: transform(csv_text.split_csv_records(value), csv_text.csv_cells),
        texts,
    )
    assert actual == [
        [cells for cells in csv.reader(io.StringIO(raw_text, newline="")) if cells]
        for raw_text in texts
    ]


@batch_settings
@given(
    batch_strategy(
        st.lists(
            st.sampled_from([*"%+ *~_./é😀g", "%20", "%2b", "%7E", "%C3%A9", "%2"]),
            max_size=6,
        ).map("".join)
    )
)
def test_url_encoding_and_decoding_match_urllib(spark, texts):
    actual = evaluate(
        spark,
        lambda value: array(paths.percent_decode(value), paths.form_encode(value)),
        texts,
    )
    assert actual == [[unquote(raw_text), quote_plus(raw_text)] for raw_text in texts]


def test_strip_removes_only_unicode_whitespace(spark):
    whitespace = "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x110000))))
    )
    expected = ["", "a", f"😀{whitespace}b", "\N{ZERO WIDTH SPACE}", "\x1f"]
    assert (
        evaluate(
            spark,
            text.strip,
            [whitespace + content + whitespace for content in expected],
        )
        == expected
    )


def test_instants_are_formatted_and_parsed_in_utc(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)
    timestamps = [
        dst_gap_timestamp,
        datetime(2026, 1, 1, 0, 0, 0, 250, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    formatted = evaluate(spark, times.iso_instant, timestamps, "timestamp")
    assert formatted == [
        "2026-03-08T02:30:00Z",
        "2026-01-01T00:00:00.000250Z",
        "1969-12-31T23:59:59.999999Z",
    ]
    assert evaluate(spark, times.parse_instant, [*formatted, "2026-03-08T02:30"]) == [
        *timestamps,
        dst_gap_timestamp,
    ]
