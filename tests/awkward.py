"""A small synthetic fleet dataset that covers edge cases in every table.

Timestamps use a coarse grid and temperatures use quarter degrees, so ties and boundary values are
common. The data is skewed: one device sends a third of all rows, many duplicating one reading.
"""

import math
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import INF, NAN, at, make_message_body

CHATTY = 1
DRIFTING = 2
FROZEN = 3
UNREGISTERED = 99

SENSOR_TYPES = [
    (1, "probe", "Acme", 10.0, 20.0),
    (2, None, " ACME ", 20.0, 10.0),
    (3, "open top", "Ölwerk, Inc.", 12.0, None),
    (4, "no limits", None, None, None),
    (5, "odd limits", "ölwerk, inc.", NAN, INF),
    (6, "unused", "\tAcme", -5.0, 5.0),
]
LOCATIONS = [
    (1, "North", "Leeds", 53.8, -1.5),
    (2, "North", "LEEDS ", 90.0, -180.0),
    (3, None, None, None, 3.0),
    (4, "Annex", "Leeds", NAN, 0.0),
    (5, "Empty", None, 91.0, 0.0),
]
DEVICES = [
    *((device_id, 1, 1) for device_id in range(1, 7)),
    *((device_id, 1, 4) for device_id in (-7, 0, 2**31 - 1)),
    (10, 2, 2),
    (11, 3, 2),
    (12, 5, 2),
    (13, 4, 3),
    (14, 1, 3),
    (15, None, 1),
    (16, 77, 1),
    (17, 1, None),
    (18, 1, 77),
    (2**32 + 1, 1, 1),
]
INACTIVE_DEVICE = (20, 3, 3)

# Synthetic message bodies that are deliberately malformed.
MALFORMED_BODIES = [
    None,
    b"",
    b"  ",
    b"{}",
    b"[]",
    b"null",
    b"42",
    "température élevée".encode(),
    b'{"timestamp": "2025-03-06 10:00:00", "deviceId": 1, "temperature": 3',
    b'{"timestamp": "2025-03-06 10:00:00", "deviceId": 1, "temperature": "ERROR"',
    b'[{"timestamp": "2025-03-06 10:00:00", "deviceId": 1, "temperature": 30}]',
    b'{"Timestamp": "2025-03-06 10:00:00", "deviceID": 1, "temperature": 30}',
    b'{"timestamp": "2025-03-06T12:00:00+02:00", "deviceId": 4, "Temperature": 30}',
    b'{"temperature": 30,\n"deviceId": 4, "timestamp": 1741255200, "x": {"temperature": 1}}',
    b'{"timestamp": "soon", "deviceId": 5, "temperature": "NaN"}',
]
MALFORMED_TEMPERATURES = [
    *["ERROR"] * 6,
    "error",
    " -3,5 ",
    "21.5",
    "7 C",
    "",
    None,
    False,
    [1],
    {},
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    measurements = _generate_measurements(rng)
    return {
        "sensor_types": SENSOR_TYPES,
        "locations": LOCATIONS,
        "devices": [*DEVICES, INACTIVE_DEVICE],
        "readings": [
            row for row in measurements if not row[0] or row[0] < at(2, days=3)
        ],
        "bus_messages": _generate_messages(rng, measurements),
        "device_changes": _generate_changes(rng),
        "inspections": _generate_inspections(rng),
    }


def _generate_measurements(rng: Random) -> list[tuple]:
    rows = []
    for device_id in [*(row[0] for row in DEVICES), UNREGISTERED, None]:
        gap_minutes = (
            [0, 1, 2, 5, 10]
            if device_id == CHATTY
            else [0, 5, 15, 15, 30, 30, 31, 60, 90, 95]
        )
        minute = 0
        while minute < 84 * 60:
            jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 250_000]))
            rows.append(
                (
                    at(minutes=minute) + jitter,
                    device_id,
                    _generate_temperature(rng, device_id, minute),
                )
            )
            minute += rng.choice(gap_minutes) if rng.random() > 0.001 else 30 * 60
    before_epoch = datetime(1969, 12, 31, 23, 20, tzinfo=UTC)
    rows += [
        (before_epoch + timedelta(minutes=13 * n), 4, 25.0 - 3 * n) for n in range(7)
    ]
    rows += [(None, device_id, 30.0) for device_id in (1, 4, 98, None)]
    rows += [(at(1, days=3), CHATTY, 22.0)] * 150 + rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_temperature(rng: Random, device_id: int | None, minute: int) -> float:
    if rng.random() < 0.02:
        return rng.choice([NAN, INF, -INF, -999.0, -273.15, 60.0])
    if device_id == FROZEN and 20 * 60 < minute < 52 * 60:
        return rng.choice([0.0, -0.0])
    seasonality = 3 * math.sin(math.tau * (minute / 1440 + (device_id or 0) % 4 / 4))
    drift = minute / 720 if device_id == DRIFTING else 0
    incident_offset = 12 if minute % 1440 < 90 or minute % 1440 > 1380 else 0
    return round(4 * rng.gauss(15 + seasonality + drift + incident_offset, 1)) / 4


def _generate_messages(rng: Random, measurements: list[tuple]) -> list[tuple]:
    messages = [(at(4, days=3), body) for body in MALFORMED_BODIES]
    for event_time, device_id, temperature in measurements:
        if (
            event_time is None
            or event_time >= at(22, days=2)
            and (device_id != 6 or event_time < at(5, days=3))
        ):
            value = (
                temperature
                if rng.random() > 0.2
                else rng.choice(MALFORMED_TEMPERATURES)
            )
            delay = timedelta(minutes=rng.choice([0, 0, 0, 0, 1, 1, -3, 30, 31, 70]))
            enqueued_time = (event_time or at(days=3)).replace(microsecond=0) + delay
            messages.append(
                (enqueued_time, make_message_body(event_time, device_id, value))
            )
    sequence_numbers = {0: 2**33, 1: -20, 2: 0}
    rows = []
    for enqueued_time, body in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice([0, 0, 1, 2])
        sequence_numbers[partition] += rng.choice([*[1] * 20, 2, 5, 130])
        publisher = rng.choice(["east", "East", None])
        rows.append(
            (partition, sequence_numbers[partition], enqueued_time, publisher, body)
        )
    rows += rng.sample(rows, 60) + [rows[100]] * 60
    rng.shuffle(rows)
    return rows


def _generate_changes(rng: Random) -> list[tuple]:
    rows = []
    for change_id in range(240):
        device_id = (
            CHATTY
            if change_id % 4
            else rng.choice([2, 4, 10, 15, 17, 97, UNREGISTERED])
        )
        change_time = at(minutes=30 * rng.randrange(-4, 150))
        state = (rng.choice([1, 1, 1, 3, None, 77]), rng.choice([1, 1, 1, 2, None, 77]))
        is_delete = rng.random() < 0.15
        rows.append(
            (
                change_id,
                device_id,
                change_time,
                is_delete,
                *((None, None) if is_delete else state),
            )
        )
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _generate_inspections(rng: Random) -> list[tuple]:
    device_ids = [*(row[0] for row in DEVICES), UNREGISTERED]
    return [
        (inspection_id, rng.choice(device_ids), at(rng.randrange(3), days=4), finding)
        for inspection_id, finding in enumerate([True, False, False, None] * 9)
    ]
