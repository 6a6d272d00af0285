"""Synthetic test data for a small university, designed to cause key collisions and conflicts.

IDs, rooms and times have very low cardinality, and values are often null, duplicated, padded,
inconsistently cased or deliberately corrupted. The calendar spans the spring DST transition.
"""

import csv
import io
import random
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape
from tests.support import parse_time

ROOMS = ["ONLINE"] * 4 + [
    "1.10",
    "A+B",
    "Café 2",
    "Hall",
    "Lab 7",
    "Lab 8",
    "R&D",
    "Loft",
    "Yard",
    "",
]
RECORDER_NAMES = [
    *ROOMS[3:9],
    "Hall",
    "Lab 9",
    "R&DD",
    "Yar",
    "Lof\N{SNOWMAN}",
    "Spare",
    None,
]
LOGINS = [
    "ana",
    "Ben",
    "cy\\d",
    "ÖZ",
    "POOLSTAFF",
    "a_rather_long_login_0001",
    "x,y",
    "Lecturer TBC",
    "",
]
MODULES = ["M1", "m2", "M3-É", 'M"4', "Module TBC", ""]
WORDS = [
    "archive",
    "Archive 2",
    "old ARCHIVE",
    "a",
    "An intro",
    "50%_off",
    "Ünit one - two",
    "",
]
DURATIONS = [60] * 6 + [30, 90, 120, 121, 1, 0, -30, 1500, 2880]
TIMES = [
    "09:00",
    "9:00",
    "09:30",
    "10:00",
    "11:00",
    "17:30",
    "23:30",
    "01:30",
    "0:30",
    "TBA",
    "25:00",
]
CHANGE_TYPES = ["ROOM", "TIME", "STAFF"]
FIRST_MONDAY = date(2024, 3, 25)
