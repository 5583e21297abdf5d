"""A small source dataset with every data quality issue that the loads must handle.

All names and addresses are synthetic, and the text is deliberately malformed. Values are drawn
from small pools to produce duplicate keys, ties and unmatched foreign keys.
"""

from random import Random

from starloom import schemas

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
COMBINING_ACUTE_ACCENT = "\N{COMBINING ACUTE ACCENT}"
EMOJI = "\N{GRINNING FACE}"

NAMES = [
    None,
    "",
    " ",
    "ani, s.t.",
    "ANI, S.T. ",
    "ani, st.",
    "dr budi skom",
    "dr.budi  phd.",
    "dr budi skam",
    "dr budi skam m",
    f"e{COMBINING_ACUTE_ACCENT}mile o'neil-ñu\r\n",
    f"{IDEOGRAPHIC_SPACE}citra{NO_BREAK_SPACE}{NO_BREAK_SPACE}spt\t",
    'say "hi",\r\nthen\\ 2nd\rline',
    f"a{EMOJI}",
    "a\N{FULLWIDTH COMMERCIAL AT}",
    "a",
]
DEPARTMENT_NAMES = [" informatika", "INFORMATIKA", None, "seni  rupa"]
EMAILS = [
    None,
    "",
    "no-at",
    " A@Example.org\n",
    *(f"{mailbox}@example.org" for mailbox in "abcdefghijklm"),
]
CODES = ["IF1", "IF1 ", "if1", "IF2", "\tIF3", "IF4", "IF5", "IF6", "", "XX9", None]
SECTION_NAMES = ["a", "A", " A", "b", "b  sore", "B Sore", "", None]
ACTIONS = [
    *["ADD"] * 9,
    *["DROP"] * 4,
    "add",
    "ADD ",
    "\tDROP",
    "Drop",
    "WAIT",
    "",
    " ",
    None,
]
STATUSES = [
    *["DISETUJUI", "DIAJUKAN"] * 3,
    "disetujui",
    "Disetujui ",
    " ditolak",
    "perlu  revisi",
    "PERLU REVISI",
    "",
    NO_BREAK_SPACE,
    None,
]
TYPICAL_DATES = [
    "2023-08-21",
    "2024-02-09",
    "2024-02-10",
    "2024-03-10",
    "2024-06-30",
    "2024-07-01",
    "2024-08-01",
    "2024-08-19",
    "2024-08-20",
    "2024-08-21",
    "2024-08-31",
    "2025-01-01",
    "2025-08-11",
]
EDGE_CASE_DATES = [
    None,
    "1899-12-31",
    "1900-01-01",
    "2262-04-11",
    "2262-04-12",
    "3024-08-20",
]
TIMES = ["00:00:00", "02:30:00", "11:59:59.5", "12:00:00", "23:59:59"]
GRADES = [
    0.0,
    1.5,
    2.5,
    3.0,
    3.5,
    4.0,
    3.125,
    85.0,
    -1.0,
    None,
    float("nan"),
    float("inf"),
]
EXTRACT_DATES = [
    "2023-08-21",
    "2024-02-10",
    "2024-08-20",
    "2024-08-20",
    "2026-01-01",
    "2026-03-01",
]
DATE_STRINGS = [
    *EDGE_CASE_DATES,
    *(
        "",
        f" {NO_BREAK_SPACE}",
        "2024-02-30",
        "2024-8-20",
        "2024-08",
        "+2024-08-20",
        "0000-00-00",
    ),
    *(
        "２０２４-08-20",
        "20240-08-20",
        f"{IDEOGRAPHIC_SPACE}2024-02-29\n",
        "2262-04-11 23:59:59.999999",
    ),
    *(
        f"2024-03-10{time}"
        for time in (" 02:30:00", "T02:30:00.5", " 02:30", "T", "  02:30:00")
    ),
    *(
        f"2024-08-20 {time}"
        for time in ("99:99:99", "24:00:00", "23:59:60", "09:15:00Z")
    ),
    *(f"2024-08-20 09:15:00.{digits}" for digits in ("", "000001", "1234567")),
]

STUDENT_NUMBERS = [-3, 9, 10, *range(95, 110), 2**62 + 1]
PLAN_IDS = [-1, *range(1, 70), 2**63 - 1]


def messy_tables(seed=0):
    choice = Random(seed).choice

    def random_date():
        return choice(TYPICAL_DATES * 3 + EDGE_CASE_DATES)

    def random_timestamp():
        date = choice([random_date()] * 9 + ["2024-09-01"])
        return date and f"{date} {choice(TIMES)}"

    def random_plan_id():
        return choice([*PLAN_IDS, *[7] * 8, None, 999])

    def random_student_semester():
        return choice([*STUDENT_NUMBERS, None, 777]), choice([1, 1, 2, 3, 4, 10, None])

    def random_advisor():
        return choice(NAMES), choice(EMAILS)

    def random_student():
        return (
            choice(NAMES),
            choice(EMAILS),
            choice([1, 2, 3, 4, 9, None]),
            choice([*range(16), None]),
        )

    def random_section():
        return (
            choice(CODES),
            choice(SECTION_NAMES),
            choice(NAMES),
            choice([0, 1, 2, 30, None]),
        )

    def random_archive_row(table):
        return (
            choice(EXTRACT_DATES),
            table,
            choice([*range(16), None]),
            choice([*STUDENT_NUMBERS[3:], 555, None]),
            choice([*range(30), None]),
            *random_student()[:3],
            *random_section(),
        )

    return {
        schemas.DEPARTMENTS: list(enumerate(DEPARTMENT_NAMES, start=1)),
        schemas.ADVISORS: [
            (advisor_id, *random_advisor()) for advisor_id in range(1, 25)
        ],
        schemas.STUDENTS: [
            (choice(STUDENT_NUMBERS), *random_student()) for _ in range(32)
        ],
        schemas.COURSES: [
            (code, choice(NAMES), choice([0, 2, 3, 4, None])) for code in CODES[:-2]
        ],
        schemas.SECTIONS: [
            (section_id, *random_section()) for section_id in range(1, 30)
        ],
        schemas.PLANS: [
            (plan_id, *random_student_semester(), random_date()) for plan_id in PLAN_IDS
        ],
        schemas.LINES: [
            (
                random_plan_id(),
                choice([*range(32), *[1] * 8, None]),
                choice(ACTIONS),
                random_date(),
            )
            for _ in range(600)
        ]
        + [(7, 1, "ADD", "2024-08-20")] * 3,
        schemas.DECISION_LOG: [
            (random_plan_id(), choice(STATUSES), random_timestamp()) for _ in range(220)
        ]
        + [
            (8, status, "2025-08-11 23:59:59")
            for status in (None, "DISETUJUI", "DISETUJUI")
        ],
        schemas.GRADES: [
            (*random_student_semester(), choice(GRADES)) for _ in range(250)
        ],
        schemas.PAYMENTS: [
            (*random_student_semester(), random_date()) for _ in range(90)
        ],
        schemas.CANCELLATIONS: [(random_plan_id(), random_date()) for _ in range(70)],
        schemas.DELIVERIES: [
            ("2024-08-20", "frs", 1, None, text) for text in DATE_STRINGS * 2
        ],
        schemas.ARCHIVE: [
            random_archive_row(table)
            for table in ("dosen_wali", "mahasiswa", "kelas", "kelas", "other") * 50
        ],
    }
