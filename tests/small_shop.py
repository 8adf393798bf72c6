"""Synthetic e-commerce test data, small enough to compute the expected results by hand."""

from tests.support import conversion, session
from touchledger.sources.schemas import CONVERSIONS, COSTS, SESSIONS

TABLES = {
    SESSIONS.name: [
        session("e1", "ua", "2023-09-01 09:00:00", "Email", (1, 0, 0)),
        session("e2", "ua", "2023-09-02 10:00:00", "Search"),
        session("e3", "ua", "2023-09-02 10:00:00", "Email", (0, 2, -1)),
        session("e4", "ua", "2023-09-02 12:00:00", "Search"),
        session("e5", "ub", "2023-09-03 08:00:00", "Display"),
        session("e6", "ua", "2023-09-01 bad", "Video"),
        session("e7", "uc", "2023-09-03 09:00:00", "Direct"),
    ],
    COSTS.name: [
        ("e1", 4.0),
        ("e2", None),
        ("e4", 6.0),
        ("e5", 5.0),
        ("e6", 2.0),
        ("unknown", 99.0),
    ],
    CONVERSIONS.name: [
        conversion("k1", "ua", "2023-09-02 12:00:00", 90.0),
        conversion("k2", "ua", "2023-09-03 00:00:00", 40.0),
        conversion("k3", "ub", "2023-09-03 07:00:00", 10.0),
    ],
}

FIRST_ORDER_WEIGHTS = [("k1", session_id, 1 / 3) for session_id in ("e1", "e2", "e3")]
SECOND_ORDER_WEIGHTS = [
    ("k2", session_id, 1 / 4) for session_id in ("e1", "e2", "e3", "e4")
]
EQUAL_WEIGHTS = FIRST_ORDER_WEIGHTS + SECOND_ORDER_WEIGHTS

EQUAL_REPORT = [
    ("Email", "2023-09-01", 4.0, 7 / 12, 40.0, 48 / 7, 10.0),
    ("Video", "2023-09-01", 2.0, 0.0, 0.0, None, 0.0),
    ("Email", "2023-09-02", 0.0, 7 / 12, 40.0, 0.0, None),
    ("Search", "2023-09-02", 6.0, 5 / 6, 50.0, 7.2, 25 / 3),
    ("Direct", "2023-09-03", 0.0, 0.0, 0.0, None, None),
    ("Display", "2023-09-03", 5.0, 0.0, 0.0, None, 0.0),
]
