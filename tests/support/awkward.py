"""Generate random tables concentrated on the jobs' boundary conditions.

All accounts, IP addresses and malformed lines are synthetic test data.
"""

import random

from shopsignal.functions.times import MAX_EVENT_TIME
from shopsignal.plans.items.views import TRAINING_CUTOFF
from tests.support.tables import make_access_line

MIDNIGHT = TRAINING_CUTOFF
# Events cluster around timestamps whose spacing exactly matches the jobs' time thresholds.
EVENT_TIMES = [
    MIDNIGHT + offset
    for offset in (-86400, -900, -60, 0, 0, 60, 900, 1800, 3600, 86400)
]

MAX_BIGINT = 2**63 - 1
USERS = [1, 1, 1, 1, 2, 3, 4, 5, -1, MAX_BIGINT, MAX_BIGINT - 1, None]
ITEMS = [10, 10, 10, 9, 9, 100, 11, -5, MAX_BIGINT, None]
IP_ADDRESSES = [
    "192.0.2.1",
    "192.0.2.1",
    "192.0.2.1",
    "192.0.2.10",
    "2001:db8::1",
    "",
    None,
]
BEHAVIORS = ["pv"] * 6 + ["cart", "cart", "buy", "buy", "fav", "PV", "pv ", "", None]
URLS = ["/", "/", "/", "/a", "/a?x=1", "/A", "/%s", "/é", "/é", "/￮", "/😀", "?q"]

MALFORMED_BEHAVIOR_LINES = [
    "",
    "user_id,item_id,category_id,behavior,event_time",
    "1,2,3,pv",
    "1,2,3,pv,",
    ",,,,",
    f"1;2;3;pv;{MIDNIGHT}",
    f"1, 2,3,pv,{MIDNIGHT}",
    f"1,{MAX_BIGINT + 1},3,pv,{MIDNIGHT}",
    f"1,2,{2**31},pv,{MIDNIGHT}",
    f"1,2,3,pv,{MIDNIGHT}000",
    "1,2,3,pv,-1",
]
MALFORMED_ACCESS_LINES = [
    "",
    make_access_line(MIDNIGHT, ""),
    make_access_line(MIDNIGHT, "/").replace(" ", "\t"),
    make_access_line(MIDNIGHT, "/").replace(" ", "  ", 1),
    make_access_line(MIDNIGHT, "/").replace("28/02", "29/02"),
    make_access_line(MIDNIGHT, "/").replace("28/02", "28/Feb"),
]


def generate_edge_case_tables(seed: int, size: int = 600) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every feed, keyed by feed name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_time() -> int:
        if rng.random() < 0.04:
            return choice([0, 0, 1, MAX_EVENT_TIME - 1, MAX_EVENT_TIME])
        return choice(EVENT_TIMES) + rng.randint(-3, 3)

    def random_time_or_null() -> int | None:
        return None if rng.random() < 0.03 else random_time()

    def random_item_id() -> int | None:
        return rng.randint(200, 260) if rng.random() < 0.15 else choice(ITEMS)

    def make_behavior_event() -> tuple:
        return (
            choice(USERS),
            random_item_id(),
            choice([1, 1, 2, None]),
            choice(BEHAVIORS),
            random_time_or_null(),
        )

    def make_behavior_line() -> tuple:
        if rng.random() < 0.1:
            return (choice(MALFORMED_BEHAVIOR_LINES),)
        item_id = choice([random_item_id(), random_item_id(), "+9", "0010"])
        return (
            f"{choice(USERS)},{item_id},7,{choice(BEHAVIORS)},{random_time()}{choice(['', ',', ',x,y'])}",
        )

    def make_log_line() -> tuple:
        if rng.random() < 0.1:
            return (choice(MALFORMED_ACCESS_LINES),)
        url = choice([*URLS, "/static/a.css", f"/p/{rng.randint(1, 40)}"])
        line = make_access_line(
            random_time(),
            url,
            choice(IP_ADDRESSES) or "",
            choice(["GET"] * 6 + ["get", "POST"]),
        )
        return (line + choice(["", "", " 200 512"]),)

    def make_login_event() -> tuple:
        event_type = choice(
            ["fail"] * 9 + ["success"] * 3 + ["challenge", "FAIL", None]
        )
        return choice(USERS), choice(IP_ADDRESSES), event_type, random_time_or_null()

    def make_order_event() -> tuple:
        order_id = choice([7, 7, 7, MAX_BIGINT, None, *[rng.randint(10, 70)] * 4])
        event_type = choice(
            ["create"] * 5 + ["pay"] * 4 + ["modify", "cancel", "PAY", None]
        )
        return order_id, event_type, random_time_or_null()

    def generate_feed_rows(make_row, *fixed_rows: tuple) -> list[tuple]:
        rows = [*fixed_rows, *(make_row() for _ in range(size))]
        rows += rng.choices(rows, k=size // 20) + [choice(rows)] * (size // 10)
        rng.shuffle(rows)
        # Sort far-future events last; otherwise all other rows would be treated as late data.
        rows.sort(key=lambda row: "2099" in str(row) or "41024447" in str(row))
        seqs = sorted(rng.sample(range(-(10**6), 10**12), len(rows)))
        sequenced_rows = [(seq, *row) for seq, row in zip(seqs, rows)]
        return rng.sample(sequenced_rows, len(sequenced_rows))

    def random_append_time_micros() -> int:
        return (choice(EVENT_TIMES) + choice([0, 300])) * 10**6 + choice([0, 1])

    topic_records = [
        (3 * (i // 2), i % 2, random_append_time_micros(), None, line)
        for i, (_, line) in enumerate(
            [*generate_feed_rows(make_behavior_line), (0, None)]
        )
    ]
    paid_order_events = [(7, "create", MIDNIGHT - 9000)] * size + [
        (7, "pay", MIDNIGHT - 8999)
    ]
    unpaid_order_events = [
        (8, "create", MIDNIGHT + offset) for offset in (7200, 9000, 12600)
    ] * 20
    account_reviews = [(i, choice(USERS[:-1]), choice([0, 1, None])) for i in range(8)]
    return {
        "behavior_events": generate_feed_rows(make_behavior_event),
        "behavior_lines": generate_feed_rows(make_behavior_line),
        "behavior_topic": topic_records + rng.choices(topic_records, k=size // 10),
        "access_lines": generate_feed_rows(make_log_line),
        "login_events": generate_feed_rows(make_login_event),
        "order_events": generate_feed_rows(
            make_order_event, *paid_order_events, *unpaid_order_events
        ),
        "account_reviews": account_reviews,
    }
