"""Edge-case rows appended to the sample tables. All values, including the malformed text, are synthetic."""

from datetime import UTC, date, datetime

from tests.support import DEFAULT_ENTRY

NAN, INF = float("nan"), float("inf")
NOON = datetime(2022, 8, 1, 12, tzinfo=UTC)


def _make_records(id_column, template, overrides):
    return [
        template | {id_column: 900_000 + index} | override
        for index, override in enumerate(overrides)
    ]


def _make_odds(*pairs):
    return [pair and {"horse_no": pair[0], "win_odds": pair[1]} for pair in pairs]


def _make_log_records(run_id, file_name, lines):
    return [
        {
            "run_id": run_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


EDGE_CASE_ROWS = {
    "race_entries": _make_records(
        "entry_id",
        DEFAULT_ENTRY,
        [
            {},
            {},
            dict.fromkeys(DEFAULT_ENTRY.keys() - {"file_year"}),
            dict.fromkeys(
                DEFAULT_ENTRY.keys() - {"file_year", "race_id", "race_date", "finish"}
            ),
            *[
                {"finish": finish}
                for finish in ("0", "999999999", "1234567890", "１0", "²", "3\n", "-1")
            ],
            *[
                {"odds": odds}
                for odds in (
                    " 3 ",
                    "3.",
                    ".5",
                    "1e3",
                    "\t3",
                    "Infinity",
                    "0",
                    "NA",
                    "３",
                )
            ],
            *[
                {"race_date": day}
                for day in (
                    "1899年12月31日",
                    "2021年2月29日 2021年3月1日",
                    "12020年01月05日",
                )
            ],
            *[{"carried_weight": weight} for weight in (NAN, INF, -INF, -0.0)],
            *[
                {"horse": name, "jockey": name}
                for name in ("a", "A ", "ｚ", "😀", "x" * 5000, "going=良")
            ],
            {"age": -1, "distance": -5, "race_id": -7, "horse_no": -1, "entry_id": -3},
            {"race_date": "2022年6月1日", "file_year": 2018, "going": "重"},
            {"race_date": "2031年6月1日", "going": "不"},
        ],
    ),
    "race_cards": _make_records(
        "card_id",
        {
            "race_id": 1,
            "horse_no": 1,
            "horse": "A",
            "race_date": date(2020, 1, 5),
            "going": "重",
        },
        [
            {},
            {"race_date": date(2020, 1, 6), "carried_weight": NAN, "jockey": "NA"},
            {"race_date": date(2022, 6, 2)},
            {"horse": None},
            {"race_id": None},
            {"race_date": None},
            {"surface": "障"},
        ],
    ),
    "predictions": _make_records(
        "prediction_id",
        {
            "model_name": "edge",
            "race_id": 1,
            "horse_no": 1,
            "scored_at": NOON,
            "score": 0.5,
            "outcome": 1,
        },
        [
            *[
                {"score": score}
                for score in (
                    0.0,
                    0.05,
                    0.1,
                    0.15,
                    0.3,
                    0.30000000000000004,
                    0.5,
                    0.6,
                    0.7,
                    1.0,
                )
            ],
            *[{"score": score} for score in (None, NAN, INF, -0.1, 1.1)],
            *[{"outcome": outcome} for outcome in (0, 0, None, -1, 2)],
            {"horse_no": None, "score": 1.0, "outcome": 0},
            {"race_id": None},
            {
                "horse_no": 2,
                "scored_at": datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
            },
            *[{"model_name": "never right", "outcome": 0}] * 3,
            {"model_name": 'a/"b"\n', "score": 1e-300},
            {"model_name": ""},
        ],
    ),
    "odds_snapshots": _make_records(
        "snapshot_id",
        {"race_id": 1, "collected_at": NOON},
        [
            {"prices": _make_odds((1, 9.0))},
            {
                "prices": _make_odds(
                    (1, 2.0), None, (None, 3.0), (2, NAN), (3, 4.0), (3, None), (1, INF)
                )
            },
            {"race_id": -2, "prices": _make_odds((1, 0.0))},
            {"race_id": 3, "prices": _make_odds((1, 2.0))},
            {"race_id": 3, "prices": None},
        ],
    )
    * 2,
    "training_logs": [
        *_make_log_records(
            -1,
            "learn_error.tsv",
            ["0\t+1e-1\t.5", "1\t1e999\t1", "2\t0.1\t1\t", "3\t 0.2\t1", "40\t0.1\t1"],
        ),
        *_make_log_records(
            -1,
            "time_left.tsv",
            [
                "1\t10\t5",
                "1\t12\t5",
                "2\t20\t-1",
                "3\t30\t0",
                "4\t31\t0",
                "999999999\t1\t1",
            ],
        ),
        *_make_log_records(-1, "other.tsv", ["5\t1\t1"]),
    ]
    * 2,
}
