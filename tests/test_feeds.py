"""Tests for parsing raw feeds and quarantining bad records. All records, valid or invalid, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date

from tests.support import assert_same_rows, make_dataframe, records, collect_tuples
from treadline.sources.customer_feed import parse_customer_records
from treadline.sources.schemas import TIRE_TELEMETRY
from treadline.sources.tables import Warehouse
from treadline.warehouse.feeds import REJECTED_SENSOR_LINES, load_sensor_lines


def parse(spark, payloads):
    feed_df = make_dataframe(
        spark, "customer_feed", records("feed_id payload", *enumerate(payloads))
    )
    return parse_customer_records(feed_df).orderBy("feed_id")


def test_default_country_applies_only_when_field_is_missing(spark):
    parsed_df = parse(
        spark,
        [
            '{"customer_id": 7, "home_zip": 1234, "consent": {"home_country": "MX"}, "Home_Country": "CA"}',
            '{"home_country": null, "customer_id": " \\u00e9\\n", "signup_date": "2024-02-29", "x": 1, "x": 2}',
        ],
    )
    assert collect_tuples(
        parsed_df.select(
            "reason", "customer_id", "home_zip", "home_country", "signup_date"
        )
    ) == [
        (None, "7", "1234", "US", None),
        (None, " é\n", None, None, date(2024, 2, 29)),
    ]


def test_reports_first_applicable_rejection_reason(spark):
    reasons = {
        '{"customer_id": "C"} {}': "malformed",
        '{"customer_id": "C"}, {"seal": "0"}': "malformed",
        '{"signup_date": "soon"}': "missing_key",
        '{"customer_id": "", "signup_date": "2023-02-29"}': "bad_value",
    }
    assert (
        dict(collect_tuples(parse(spark, reasons).select("payload", "reason")))
        == reasons
    )


def test_fuzzed_payload_is_malformed_iff_not_a_json_object(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, fuzzed_payloads = random.Random(0), set()
    while len(fuzzed_payloads) < 20_000:
        text = '{"customer_id": "C1", "tags": ["a", -1.5e3, true], "more": {"x": null}, "email": "\\u00e9"}'
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            noise = rng.choice(["", "\\x", *"{}[]:,\"'\\/ 0+.e\n\t\x00\ufeff"])
            text = text[:pos] + noise + text[pos + rng.randrange(3) :]
        fuzzed_payloads.add(text)
    reasons = collect_tuples(parse(spark, fuzzed_payloads).select("payload", "reason"))
    assert [
        text
        for text, reason in reasons
        if (reason == "malformed") == is_json_object(text)
    ] == []


def test_rejected_lines_retain_file_name_text_and_reason(spark):
    warehouse = Warehouse(spark)
    warehouse.table(TIRE_TELEMETRY).replace(
        make_dataframe(spark, "tire_telemetry", [{"telemetry_id": "loaded"}])
    )
    reasons = {
        ",".join(TIRE_TELEMETRY.columns): "header",
        "new,,,,many,,,,,,": "bad_value",
        "new,,,,5,,,,,,": None,
        "new,,,,6,,,,,,": "duplicate",
        "loaded,,,,7,,,,,,": "duplicate",
        ",,,,8,,,,,,": "missing_key",
        "cut,off": "malformed",
    }
    lines = [(line_id, "upload.csv", text) for line_id, text in enumerate(reasons)]
    load_sensor_lines(
        warehouse,
        make_dataframe(
            spark, "telemetry_lines", records("line_id file_name line_text", *lines)
        ),
    )
    assert_same_rows(
        warehouse["tire_telemetry"].select("telemetry_id", "miles"),
        [("loaded", None), ("new", 5)],
    )
    rejected = [(*line, reasons[line[2]]) for line in lines if reasons[line[2]]]
    assert_same_rows(warehouse.table(REJECTED_SENSOR_LINES).read(), rejected)
