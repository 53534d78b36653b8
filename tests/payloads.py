"""Edge-case payloads for parsing and validation tests.

All of these are made up for the tests: they exercise each way a payload can be accepted,
rejected or only partly understood. Each entry is (case, expected route, payload), where
the route is "A" (accepted) or "R" (rejected) and None stands for a NULL value.
"""

EDGE_CASES = [
    (1, "A", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":100,"timestamp":"2024-01-01T00:00:00Z"}'),
    (2, "A", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":50,"timestamp":"2024-01-01T00:00:10.123456789Z"}'),
    (3, "A", '{"user":"u1","productType":"digital","eventType":"refund","category":"game","amount":30,"timestamp":"2024-01-01T00:00:00Z"}'),
    (4, "R", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":0,"timestamp":"2024-01-01T00:00:20.123456Z"}'),
    (5, "R", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":-5,"timestamp":"2024-01-01T00:00:00Z"}'),
    (6, "R", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":null,"timestamp":"2024-01-01T00:00:00Z"}'),
    (7, "R", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":"7","timestamp":"2024-01-01T00:00:00Z"}'),
    (8, "R", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":7.5,"timestamp":"2024-01-01T00:00:00Z"}'),
    (9, "R", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":2147483648,"timestamp":"2024-01-01T00:00:00Z"}'),
    (10, "A", '{"user":"u2","productType":"digital","eventType":"purchase","category":"game","amount":2147483647,"timestamp":"2024-01-01T00:00:00Z"}'),
    (11, "A", '{"user":"u3","productType":"digital","eventType":"purchase","category":"game","amount":9,"timestamp":"n/a"}'),
    (12, "A", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":1,"timestamp":"2024-01-01T03:00:00+03:00"}'),
    (13, "A", '{"user":"u1","productType":"digital","eventType":"purchase","category":"game","amount":2,"timestamp":"2024-01-01T00:00:00Z","z":1}'),
    (14, "A", '{"user":42,"productType":"digital","eventType":"purchase","category":"game","amount":3,"timestamp":"2024-01-01T00:00:00Z"}'),
    (15, "A", '{"amount":4}'),
    (16, "R", '{"Amount":4}'),
    (17, "R", "not json"),
    (18, "R", ""),
    (19, "R", None),
    (20, "R", '[{"user":"u1","amount":5}]'),
    (21, "R", '{"user":"u1","amount":5,'),
    (22, "R", "{}"),
    (23, "A", '{"user":"a | b","productType":"digital","eventType":"purchase","category":"game","amount":6,"timestamp":"2024-01-01T00:00:00Z"}'),
]


def envelope_rows(cases=EDGE_CASES, partition: int = 0, start_offset: int = 0):
    """Topic records carrying the payloads, keyed by the user text when there is one."""
    import datetime as dt
    import json

    rows = []
    for i, (_case, _route, payload) in enumerate(cases):
        key = None
        if payload:
            try:
                doc = json.loads(payload)
                if isinstance(doc, dict) and isinstance(doc.get("user"), str):
                    key = doc["user"].encode()
            except ValueError:
                pass
        rows.append(
            (
                key,
                None if payload is None else payload.encode(),
                "transactions",
                partition,
                start_offset + i,
                dt.datetime(2024, 1, 1, 0, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i),
                0,
            )
        )
    return rows
