"""Tests for CSV extracts, JSON messages and topics. All malformed lines and payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from math import isfinite

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake import schemas
from ledgerlake.quality import delivery
from ledgerlake.sources import events, extracts, parquet, topics
from ledgerlake.streaming import queries as streaming
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples

NULL_EVENT = (None,) * 7


def decode(spark, payloads):
    return collect_tuples(
        events.decode_events(
            make_df(spark, "payload binary", [(payload,) for payload in payloads])
        )
    )


def test_read_extract_preserves_raw_values(spark, tmp_path):
    expected_by_line = {
        '1,"Щит, ""и"" меч",  ,mass,31-02-2026': (
            1,
            'Щит, "и" меч',
            "  ",
            "mass",
            "31-02-2026",
        ),
        ' 2 ,back\\slash,"",,': (2, "back\\slash", None, None, None),
        "x,short": (None, "short", None, None, None),
        "#4,a,b,c,d,surplus": (None, "a", "b", "c", "d"),
        ",,,,": (None,) * 5,
    }
    text = "\r\n".join(
        ["client_id,full_name,city,segment,reg_date", "", " \t", *expected_by_line]
    )
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        extracts.read_extract(spark, str(tmp_path), schemas.CLIENT),
        [*expected_by_line.values()] * 2,
    )


def test_extract_write_read_round_trip(spark, tmp_path):
    rows = [
        (1, 'a "b", c\\', "  ", None, "2020-01-01"),
        (None, " x ", "Омель\t", "mass", None),
    ]
    extracts.write_extract(make_df(spark, schemas.CLIENT, rows), f"{tmp_path}/clients")
    assert_same_rows(
        extracts.read_extract(spark, f"{tmp_path}/clients", schemas.CLIENT), rows
    )


def test_schema_inference_falls_back_to_string_on_invalid_date(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,balance,opened,joined\n1,2.5,2020-01-01,2020-01-01\n,3,2021-01-01,31-02-2026\n"
    )
    df = extracts.read_extract(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["int", "double", "date", "string"]
    assert collect_tuples(df)[1] == (None, 3.0, date(2021, 1, 1), "31-02-2026")


@pytest.mark.parametrize(
    "payload",
    [
        None,
        b"",
        b"null",
        b'"text"',
        b'[{"tx_id": 1}]',
        b'{"tx_id": 1',
        b'{"tx_id": 1,}',
        b'{"tx_id": 1} x',
        b'{"tx_id": 1},{"tx_id": 2}',
        b'{"tx_id": 1}]',
        b"{'tx_id': 1}",
        b'{"tx_id": 1, "amount": NaN}',
        b'{"tx_id": 1, "merchant": "a\\q}',
        b'{"tx_id": 1, "merchant": "a\n}',
        b'{"tx_id": 1, "x": {"a": tru}}',
        b'{"tx_id":1,"account_id":2,"amount":3.5},{}] junk',
        b'{"tx_id": 1},{"_seal": 42}]',
    ],
)
def test_decode_returns_nulls_unless_payload_is_single_json_object(spark, payload):
    assert decode(spark, [payload]) == [NULL_EVENT]


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = b'{"ts": 17, "tx_id": "1", "account_id": 2, "amount": 3, "x": {"status": "a"}, "merchant": [1, true]}'
    assert decode(spark, [payload]) == [(None, 2, 3.0, None, "[1,true]", None, "17")]


def test_decode_preserves_number_format_in_string_fields(spark):
    numbers = ["12345678.5", "-0.00025", "1e400", "2.5", "1.0E7"]
    payloads = [
        f'{{"merchant" : {number}, "status": "1.0E7", "x": {{"status": 3.5}}}}'.encode()
        for number in numbers
    ]
    assert decode(spark, payloads) == [
        (None, None, None, None, number, "1.0E7", None) for number in numbers
    ]


def test_decode_returns_nulls_for_truncated_payloads(spark):
    payload = '{"tx_id": 12, "amount": 1.5, "merchant": "a\\"}é", "x": [{}], "status": null}'.encode()
    assert set(decode(spark, [payload[:length] for length in range(len(payload))])) == {
        NULL_EVENT
    }


def test_fuzzed_payload_validity_matches_strict_json_parser(spark):
    rng = random.Random(3)
    fields = dict(zip(schemas.TRANSACTION.names, [12, 3, 4.5, "a", 'b"}', "c", "d"]))
    valid_payloads = [
        json.dumps(fields),
        json.dumps({**fields, "x": [{"y": None}, True]}),
        '{"tx_id": 1, "amount": 2}',
    ]
    fragments = [*'{}[],:"\\ x0-.', "", "", ",{}]", "},{", '":1}]', "null"]

    def mutate(text):
        for _ in range(rng.randint(1, 3)):
            index = rng.choice([len(text), rng.randrange(len(text))])
            text = (
                text[:index] + rng.choice(fragments) + text[index + rng.randint(0, 2) :]
            )
        return text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    fuzzed_payloads = {mutate(rng.choice(valid_payloads)) for _ in range(5_000)}
    decoded_df = events.with_event(
        make_df(spark, "payload binary", [(text.encode(),) for text in fuzzed_payloads])
    )
    is_parsed = dict(
        collect_tuples(decoded_df.selectExpr("string(payload)", "event IS NOT NULL"))
    )
    assert [
        text
        for text in sorted(fuzzed_payloads)
        if is_parsed[text] != is_json_object(text)
    ] == []


_ids = st.none() | st.integers(-(2**63), 2**63 - 1)
_texts = st.none() | st.text()
_amounts = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(_ids, _ids, _amounts, _texts, _texts, _texts, _texts),
        min_size=5,
        max_size=30,
    )
)
def test_event_encode_decode_round_trip(spark, rows):
    payloads = [
        payload
        for (payload,) in collect_tuples(
            events.encode_events(make_df(spark, schemas.TRANSACTION, rows))
        )
    ]
    assert [tuple(json.loads(payload).values()) for payload in payloads] == rows
    assert decode(spark, payloads) == rows


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_event_replay_is_lossless(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    messages = collect_tuples(streaming.publish_events(spark, data_dir))
    source_rows = run_sql("SELECT * FROM tx_events", data_dir).fetchall()
    expected = [
        (
            *row[:2],
            row[2] if row[2] is not None and isfinite(row[2]) else None,
            *row[3:],
        )
        for row in source_rows
    ]
    assert_same_rows([message[1:] for message in messages], expected)
    for payload, *fields in messages:
        assert list(json.loads(payload).items()) == list(
            zip(schemas.TRANSACTION.names, fields)
        )
        assert "\n" not in payload and "\\u04" not in payload


def test_folder_topic_offsets_are_unique_and_contiguous(spark, tmp_path):
    topic = topics.FolderTopic(f"{tmp_path}/topic")
    for num_partitions in (3, 5):
        topic.publish(
            spark.range(20, numPartitions=num_partitions).selectExpr(
                "binary('a') AS payload"
            )
        )
    assert len({message[:2] for message in collect_tuples(topic.read(spark))}) == 40
    health_df = delivery.partition_health(topic.read(spark))
    assert (
        collect_tuples(health_df.select("first_offset", "missing_offsets"))
        == [(0, 0)] * 5
    )


def test_partition_health_reports_missing_offsets(spark):
    partition_offsets = [(0, 5), (0, 6), (0, 9), (1, 70)]
    health_df = delivery.partition_health(
        make_df(spark, schemas.MESSAGE, partition_offsets)
    ).drop("last_arrival")
    assert_same_rows(health_df, [(0, 5, 9, 3, 2), (1, 70, 70, 1, 0)])


def test_converts_kafka_records_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = topics.from_kafka_records(
        make_df(spark, kafka_schema, [(None, b"{}", "t", 1, 2, datetime(2024, 4, 1))])
    )
    assert messages_df.schema == schemas.MESSAGE
    assert collect_tuples(messages_df) == [(1, 2, datetime(2024, 4, 1), b"{}")]


def test_kafka_topic_starts_from_earliest_offset_unless_overridden():
    assert (
        topics.KafkaTopic("host:1", "t").read_options["startingOffsets"] == "earliest"
    )
    topic = topics.KafkaTopic("host:1", "t", options={"startingOffsets": "latest"})
    assert topic.read_options == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "t",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "1000000",
    }


def test_file_mask_excludes_non_matching_files(spark, tmp_path):
    parquet.replace_table(spark.range(9), f"{tmp_path}/table")
    parquet.replace_table(spark.range(3), f"{tmp_path}/table")
    (tmp_path / "table" / "notes.txt").write_text("not Parquet")
    assert (
        parquet.read_table(spark, f"{tmp_path}/table", file_mask="*.parquet").count()
        == 3
    )
