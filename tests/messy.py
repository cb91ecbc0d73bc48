"""Generate small input tables of mostly edge-case rows. All data, including the corrupted text, is synthetic.

Values are sampled from small pools so that IDs, keys, timestamps and log positions collide and hit the
boundary conditions that the jobs must handle.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.builders import START_MS, timestamp_at, click, make_row_image, make_request

_SECONDS_PER_DAY = 86_400
_TOPICS = ["trails", "trails", "trails", "007", "a b/c=d%20"]
_KEYS = ["member-1000"] * 4 + [
    "member-1",
    "member-2",
    "Member-1",
    "member-01",
    "gäst-客",
    "",
]
_LINKS = ["/a", "/a?x=1#y", "/A#z?", "?only", "", '/q"uo\\te\n', "/😀 ", None, 7]
_INVALID_TIMESTAMPS = [
    None,
    "12",
    1.5,
    float(START_MS),
    -1,
    START_MS * 1000,
    2**63,
    [1],
]
_DEVICE_TYPES = ["pc", "pc", "tablet", "smartphone", "PC", None]
_OPERATING_SYSTEMS = [
    "Quillux",
    "Quillux ",
    "Café",
    "Café",
    "",
    "😀" * 100,
    "x" * 101,
    None,
]
_NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "undefined",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"id":"m1"}]',
    "{'id':'m1'}",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    requests = _random_requests(rng)
    return {
        "ingest_requests": _with_duplicates(rng, requests),
        "delivery_reports": _with_duplicates(rng, _random_reports(rng, requests)),
        "buffered_clicks": _with_duplicates(rng, _random_buffered_clicks(rng)),
        "fallback_files": _files(rng),
        "click_log": _random_click_log(rng),
        "visit_baseline": _random_baseline(rng),
        "visit_change_log": _generate_change_log(rng),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    result = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
    rng.shuffle(result)
    return result


def _maybe_corrupt(rng: Random, text: str, probability: float) -> str:
    if rng.random() >= probability:
        return text
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [
            truncated,
            truncated,
            text + "}",
            text + text,
            f"{text},{text}",
            rng.choice(_NON_OBJECT_PAYLOADS),
        ]
    )


def _encode_with_corruption(rng: Random, text: str) -> bytes:
    return (
        text.encode().replace(b"i", b"\xff", 1)
        if rng.random() < 0.02
        else text.encode()
    )


def _random_message_id(rng: Random) -> object:
    return rng.choice(
        [f"m{rng.randrange(600)}"] * 12
        + ["stuck", rng.choice([17, "17", "", "M1", True])]
    )


def _random_click(rng: Random, missing_id_rate: float) -> dict:
    minutes = rng.choice([0, -4 * 1440, 1440]) + 30 * rng.randrange(12)
    time_ms = START_MS + minutes * 60_000 + rng.choice([0, 0, 1, -1, 600_000])
    fields = {
        "tab": {"id": "nested", "time": 0},
        "link": rng.choice(_LINKS),
        "time": rng.choice(
            [time_ms] * 8
            + [rng.choice(_INVALID_TIMESTAMPS), rng.choice([0, 253402300799999])]
        ),
        "id": _random_message_id(rng),
    }
    if rng.random() < missing_id_rate:
        fields["ID"] = fields.pop("id")
    return fields


def _random_payload(rng: Random, flaws: float = 0.08) -> str:
    fields = _random_click(rng, flaws)
    browser_payload = click(fields.get("id"), fields["time"], fields["link"])
    variants = [
        browser_payload,
        json.dumps(fields),
        json.dumps(fields, ensure_ascii=False),
    ]
    return _maybe_corrupt(rng, rng.choice(variants), flaws)


def _random_element(rng: Random) -> object:
    common_variants = [
        _random_payload(rng, 0.02),
        f" {json.dumps({**_random_click(rng, 0), 'payload': 'not a retry'})}",
        {"key": "ignored", "payload": _random_payload(rng, 0.02)},
        {"payload": _random_click(rng, 0.02)},
        _random_click(rng, 0.02),
    ]
    return rng.choice(
        common_variants
        if rng.random() < 0.97
        else [None, 17, [], {"payload": None, "id": "m1"}]
    )


def _random_requests(rng: Random) -> list[dict]:
    rows = []
    for request_id in rng.sample(range(1, 1000), 160):
        elements = [_random_element(rng) for _ in range(rng.choice([0, 1, 1, 2, 3, 5]))]
        elements += elements[:1] * (rng.random() < 0.2)
        body = _maybe_corrupt(
            rng, json.dumps(elements, indent=rng.choice([None, 1])), 0.08
        )
        rows.append(
            make_request(
                request_id,
                received_at=timestamp_at(
                    rng.randrange(6) * _SECONDS_PER_DAY
                    + rng.choice([-10, 0, 590, 3600.000001])
                ),
                endpoint=rng.choice(["fallback", "fallback", "primary", "Fallback"]),
                topic=rng.choice(_TOPICS),
                event_key=rng.choice(_KEYS),
                broker_reachable=rng.choice([True, True, False, None]),
                body=None if rng.random() < 0.02 else body,
            )
        )
    return rows


def _extract_message_ids(body: str | None) -> list[str]:
    """Return an approximate list of the message IDs in a request body, for generating delivery reports."""
    candidate_ids = [f"m{i}" for i in range(600)] + ["stuck", "M1"]
    matched_ids = [
        message_id
        for message_id in candidate_ids
        if f'"{message_id}"' in (body or "").replace("\\", "")
    ]
    return matched_ids + ["17", "", "true"][: len(body or "") % 4]


def _random_reports(rng: Random, requests: list[dict]) -> list[dict]:
    rows = []
    for request in requests:
        skew_factor = 15 if request is requests[0] else 1
        for message_id in (
            _extract_message_ids(request["body"]) + [None][: rng.randrange(2)]
        ) * skew_factor:
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                error = rng.choice([None, None, None, "timed out", "Timed out", ""])
                delay = rng.choice([0, 1, 1, 12.5, 20, 20.000001, -0.000001, 300])
                rows.append(
                    {
                        "request_id": (
                            request["request_id"] if rng.random() < 0.95 else 5000
                        ),
                        "message_id": message_id,
                        "reported_at": request["received_at"]
                        + timedelta(seconds=delay),
                        "topic": request["topic"] if rng.random() < 0.9 else "other",
                        "error_text": error,
                        "log_partition": rng.choice([0, 1, None]),
                        "log_offset": rng.choice([5, 6, 7, None]),
                    }
                )
    return rows


def _random_buffered_clicks(rng: Random) -> list[dict]:
    return [
        {
            "message_id": str(_random_message_id(rng)),
            "topic": rng.choice(_TOPICS),
            "event_key": rng.choice(_KEYS),
            "link": rng.choice(["/a", "/b", "/￿", "/😀", None]),
            "time_ms": rng.choice([None, -5, START_MS, START_MS + 1]),
        }
        for _ in range(110)
    ]


def _random_store_line(rng: Random) -> str:
    record = {
        "key": rng.choice([*_KEYS, None, 5]),
        "value": _random_payload(rng),
        "node": "extra",
    }
    record.pop(rng.choice(["node"] * 10 + ["key", "value"]))
    line = _maybe_corrupt(rng, json.dumps(record, ensure_ascii=False), 0.08)
    return rng.choice([line] * 10 + [line + "\r", f"{line}\r{line}", "", " \t\r", "\f"])


def _files(rng: Random) -> list[dict]:
    topics = rng.choices(_TOPICS, k=230)
    return [
        {
            "file_path": f"topic={topic}/data_{file_index}",
            "topic": topic,
            "written_at": timestamp_at(
                rng.choice([-7, -6, -5]) * _SECONDS_PER_DAY + rng.randrange(3)
            ),
            "file_text": "\n".join(
                _random_store_line(rng) for _ in range(rng.randrange(4))
            ),
        }
        for file_index, topic in enumerate(topics)
    ]


def _place(rng: Random, records: list[dict], days: range) -> list[dict]:
    """Assign partitions, offsets with gaps, and log timestamps that are out of order relative to the offsets."""
    last_offsets: dict[tuple, int] = {}
    for record in records:
        topic_partition = record.get("topic"), record.setdefault(
            "log_partition", rng.choice([0, 0, 0, 1])
        )
        last_offsets[topic_partition] = last_offsets.get(
            topic_partition, 2**31
        ) + rng.choice([1] * 12 + [2, 10**10])
        record["log_offset"] = last_offsets[topic_partition]
        record["log_time"] = timestamp_at(
            rng.choice(days) * _SECONDS_PER_DAY
            + rng.choice([0, 60, 1800, 3599.9995, 3600, 9000])
        )
    rng.shuffle(records)
    return records


def _random_click_log(rng: Random) -> list[dict]:
    records = [
        {
            "topic": rng.choice(_TOPICS),
            "msg_key": rng.choice(_KEYS).encode() if rng.random() < 0.95 else None,
            "msg_value": (
                _encode_with_corruption(rng, _random_payload(rng))
                if rng.random() < 0.97
                else None
            ),
        }
        for _ in range(400)
    ]
    redeliveries = [dict(record) for record in rng.choices(records, k=100)]
    return _place(rng, records + redeliveries, range(-5, 6))


def _random_row_key(rng: Random) -> tuple[str, int]:
    if rng.random() < 0.3:
        return "hot", 0
    return rng.choice([f"v{rng.randrange(14)}"] * 20 + ["v" * 41]), rng.choice(
        [0, 1800, -4 * _SECONDS_PER_DAY]
    )


def _random_row_image(rng: Random, key: tuple[str, int]) -> dict | None:
    row = make_row_image(
        *key,
        user_id=rng.choice([1000, 1000, 1, 2, "1", 1.5, None]),
        visited_page=rng.choice(
            ["a.html", "a.html", "A.html", "p" * 20, "p" * 21, 404, None]
        ),
        device_type=rng.choice(_DEVICE_TYPES),
        device_os=rng.choice(_OPERATING_SYSTEMS),
        came_from=rng.choice(["mail", None, False, 1.5, [1], {"a": 1}]),
    )
    return rng.choice(
        [row] * 12 + [make_row_image(*key)] * 12 + [None, {}, {**row, "visit_time": -1}]
    )


def _random_baseline(rng: Random) -> list[dict]:
    keys = sorted({_random_row_key(rng) for _ in range(30)} | {("untouched", 0)})
    return [
        {
            **make_row_image(*key, user_id=rng.choice([1, 1000])),
            "visit_time": timestamp_at(key[1]),
        }
        for key in keys
    ]


def _random_change_records(
    rng: Random, op: str, key: tuple[str, int], lsn: int, flaws: float
) -> list[dict]:
    commit_ms = (
        START_MS
        + (
            rng.choice([-10, -4, -4, 1, 1, 2]) * _SECONDS_PER_DAY
            + rng.choice([0, 54_000])
        )
        * 1000
    )
    source = {
        "lsn": lsn,
        "txId": rng.choice([lsn // 500, lsn // 500, 1, None]),
        "ts_ms": rng.choice([commit_ms] * 4 + [commit_ms - 1, commit_ms + 1, None, -5]),
    }
    before, after = (
        (_random_row_image(rng, key), _random_row_image(rng, key))
        if flaws
        else (make_row_image(*key), make_row_image(*key))
    )
    payload = {
        "op": op,
        "before": before,
        "after": after,
        "source": source,
        "ts_ms": commit_ms + 5,
    }
    envelope = {"schema": {"payload": {"op": "c"}}, "payload": payload}
    if rng.random() < flaws:
        invalid_fields = rng.choice(
            [
                {"op": op.upper()},
                {"op": None},
                {"source": None},
                {"source": {"lsn": str(lsn)}},
            ]
        )
        envelope = rng.choice(
            [
                {"payload": {**payload, **invalid_fields}},
                payload,
                {**payload, "payload": "text"},
            ]
        )
    key_json = json.dumps(
        {
            "payload": {
                "visit_id": key[0],
                "visit_time": make_row_image(*key)["visit_time"],
            }
        }
    )
    record = {
        "log_partition": rng.choice([0, 0, 0, 1]),
        "msg_key": rng.choice(
            [key_json.encode()] * 20 + [None, b"\xff", key_json.upper().encode()]
        ),
        "msg_value": _maybe_corrupt(rng, json.dumps(envelope), flaws).encode(),
    }
    if flaws:
        record["msg_value"] = _encode_with_corruption(rng, record["msg_value"].decode())
    has_tombstone = rng.random() < (0.8 if op == "d" else 0.03)
    return [record] + [{**record, "msg_value": None}] * has_tombstone


def _generate_change_log(rng: Random) -> list[dict]:
    records = []
    for _ in range(330):
        key = _random_row_key(rng)
        lsn = 10 * rng.randrange(600)
        # Redeliveries reuse the original key and LSN; all other fields are generated independently.
        for _ in range(rng.choice([1, 1, 1, 2])):
            records += _random_change_records(
                rng, rng.choice("ccuuudr"), key, lsn, flaws=0.08
            )

    key = "moving", 0
    for lsn in range(5, 305, 10):
        new_key = rng.choice(
            [("moving", key[1] + 1)] * 8
            + [("back", key[1] % 2 + 7), _random_row_key(rng)]
        )
        records += _random_change_records(
            rng, "d", key, lsn, 0
        ) + _random_change_records(rng, "c", new_key, lsn, 0)
        key = new_key
    return _place(rng, records, range(-4, 2))
