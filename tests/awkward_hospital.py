"""Generate a small edge-case dataset for tests. All patients, codes, texts and images are synthetic.

It covers nulls, NaN and infinities, duplicate rows, timestamps at and around every boundary, a daylight saving
transition, cycles in the code hierarchy, corrupt files, and skewed keys that account for a third of their table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from tests.support import encode_png, write_table

NAN, INF = float("nan"), float("inf")
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
HOT_PATIENT_ID = 1

TEXTS = [
    None,
    "",
    " ",
    "Not Done",
    "not  done twice",
    " Lead",
    "5",
    "10",
    "ÉCHO µm",
    "～",
    "\U0001f600",
    "a\nb c",
]
DIAGNOSIS_TEXTS = [
    None,
    "",
    'SAID "NO", TWICE',
    "A\\",
    '\\"',
    " OUTER ",
    "TWO\nLINES",
    "CR\r\nLF",
    "CR\rONLY",
    "# É ±",
]
CODES = {
    "DIAGNOSES_ICD": [
        "4280",
        "428.0",
        "428",
        "42",
        "E8497",
        "e8497",
        "E84",
        "V4581",
        "0389",
        " 4280",
        "999",
        "",
        None,
    ],
    "PROCEDURES_ICD": ["3961", "39.61", "39", "0066", "4280", "", None],
    "PRESCRIPTIONS": [
        "001",
        "002",
        "003",
        "004",
        "005",
        "006",
        "1",
        "0",
        'A,"B"\n',
        "",
        None,
    ],
    "UNLISTED": ["4280"],
}


def write_edge_case_dataset(folder: Path) -> None:
    rng = random.Random(7)
    admissions = _admissions(rng)
    stays = _stays(rng, admissions)
    tables = {
        "patients": _patients(rng),
        "admissions": admissions,
        "icustays": stays,
        "chartevents": _make_readings(rng, stays, 1500),
        "labevents": _make_readings(rng, stays, 900),
        "outputevents": [
            row | {"value": row["valuenum"]} for row in _make_readings(rng, stays, 600)
        ],
        "visit_codes": _make_visit_codes(rng, admissions),
        "medical_codes": _make_medical_codes(),
        "inference_log": _make_inference_log(rng),
        "ecg_records": _make_recordings(rng),
        "molecules": _make_molecules(rng),
        "xray_files": _make_images(),
        "documents": _make_documents(rng),
        "embeddings": _make_embeddings(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))


def _patients(rng):
    adult_cutoff = DST_GAP_TIME - 18 * timedelta(days=365.2425)
    birth_dates = [datetime(1950, 5, 5)] * 3 + [
        adult_cutoff,
        adult_cutoff + TICK,
        datetime(1724, 1, 1),
        datetime(2030, 1, 1),
    ]
    death_dates = [None, None, None, DST_GAP_TIME + DAY, DST_GAP_TIME + 400 * DAY]
    return [
        {
            "subject_id": subject_id,
            "gender": rng.choice("MFf"),
            "dob": birth_dates[subject_id % len(birth_dates)],
            "dod": rng.choice(death_dates),
            "dod_hosp": rng.choice(death_dates),
            "expire_flag": 0,
        }
        for subject_id in range(1, 61)
    ]


def _admissions(rng):
    rows = []
    for hadm_id in rng.sample(range(1000, 1200), 150):
        admit_time = DST_GAP_TIME + rng.choice([0, 0, 0, 20, 40, 300]) * DAY
        rows.append(
            {
                "subject_id": rng.choice(
                    [HOT_PATIENT_ID, rng.randint(2, 55), rng.randint(30, 64)]
                ),
                "hadm_id": hadm_id,
                "admittime": admit_time,
                "dischtime": admit_time + rng.choice([-1, 3, 3, 9]) * DAY,
                "deathtime": rng.choice(
                    [None] * 6 + [admit_time + DAY + 999_999 * TICK, admit_time - DAY]
                ),
                "admission_type": "EMERGENCY",
                "insurance": rng.choice([None, "Private"]),
                "diagnosis": rng.choice(DIAGNOSIS_TEXTS),
                "hospital_expire_flag": rng.choice([0, 0, 0, 1, None, 2]),
            }
        )
    return rows


def _stays(rng, admissions):
    sampled_visits = [
        visit for visit in admissions for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]
    return [
        {
            "subject_id": visit["subject_id"] + (rng.random() < 0.05),
            "hadm_id": visit["hadm_id"],
            "icustay_id": 5000 + index,
            "first_careunit": "MICU",
            "last_careunit": rng.choice(["MICU"] * 12 + ["micu", None]),
            "first_wardid": 1,
            "last_wardid": rng.choice([1] * 12 + [2, None]),
            "intime": visit["admittime"],
            "outtime": rng.choice(
                [
                    None,
                    *(visit["admittime"] + hours * HOUR for hours in (25, 70, 70, 70)),
                ]
            ),
            "los": rng.choice(
                [None, NAN, INF, *(rng.uniform(0, 9) for _ in range(20))]
            ),
        }
        for index, visit in enumerate(sampled_visits)
    ]


def _make_readings(rng, stays, count):
    offsets = [
        hours * HOUR - ticks * TICK
        for hours in (0, 1, 2, 25, 49, 61, 70)
        for ticks in (-1, 0, 0, 1)
    ]
    rows = []
    for stay in rng.choices(stays, k=count):
        chart_time = stay["intime"] + rng.choice(offsets)
        item_id = rng.choice([7, 7, 7, 8, 9, 70, rng.randint(100, 130)])
        numeric_value = {7: rng.gauss(0, 50), 8: 0.1}.get(
            item_id, rng.choice([-0.0, 0.0, 1.0, 2.5, 1e6])
        )
        rows.append(
            {
                "subject_id": stay["subject_id"],
                "hadm_id": rng.choice(
                    [stay["hadm_id"]] * 20 + [None, 77, stays[0]["hadm_id"]]
                ),
                "icustay_id": rng.choice(
                    [stay["icustay_id"]] * 12
                    + [None, 77, rng.choice(stays)["icustay_id"]]
                ),
                "itemid": item_id,
                "charttime": rng.choice(
                    [chart_time] * 30 + [None, chart_time - 30 * HOUR]
                ),
                "storetime": rng.choice(
                    [
                        None,
                        chart_time,
                        chart_time,
                        chart_time + DAY,
                        chart_time + DAY + TICK,
                    ]
                ),
                "value": rng.choice(TEXTS),
                "valuenum": rng.choice(
                    [numeric_value] * 9 + [None, None, None, NAN, INF, -INF]
                ),
            }
        )
    return rows + rows[:40]


def _make_visit_codes(rng, admissions):
    rows = []
    for visit in rng.choices(admissions[:-8], k=2200):
        table = rng.choices(list(CODES), weights=[8, 5, 6, 1])[0]
        rows.append(
            {
                "subject_id": rng.choice([visit["subject_id"]] * 30 + [None, 2]),
                "hadm_id": rng.choice([visit["hadm_id"]] * 30 + [None, 77]),
                "source_table": table,
                "seq_num": rng.choice([None, 1, 1, 2, 3]),
                "code": rng.choice(CODES[table]),
                "startdate": rng.choice(
                    [
                        None,
                        visit["admittime"],
                        visit["admittime"] + DAY + 700_000 * TICK,
                    ]
                ),
                "dosage": rng.choice([None, "", "5 mg", "10 mg"]),
            }
        )
    hot_visit = next(
        visit for visit in admissions if visit["subject_id"] == HOT_PATIENT_ID
    )
    hot_key_row = {
        "subject_id": HOT_PATIENT_ID,
        "hadm_id": hot_visit["hadm_id"],
        "source_table": "DIAGNOSES_ICD",
        "code": "0389",
    }
    return rows + rows[:50] + [hot_key_row] * 1100


def _make_medical_codes():
    def make_row(vocabulary, code, parent=None, *targets):
        maps_to = [
            target and dict(zip(("vocabulary", "code"), target)) for target in targets
        ]
        name = None if code.endswith("1") else f"{vocabulary} {code}"
        return {
            "vocabulary": vocabulary,
            "code": code,
            "parent_code": parent,
            "name": name,
            "maps_to": maps_to or None,
        }

    return [
        make_row(
            "ICD9CM",
            "428.0",
            "428",
            ("CCSCM", "b"),
            ("CCSCM", "a"),
            ("CCSCM", "b"),
            None,
        ),
        make_row("ICD9CM", "428", "no row", ("CCSCM", None), ("CCSPROC", "p")),
        make_row("ICD9CM", "E849.7", "loop 1", ("CCSCM", "a")),
        make_row("ICD9CM", "V45.81", "V45.81", ("CCSCM", "c")),
        make_row("ICD9CM", "038.9", "deep 0"),
        *(
            make_row("ICD9CM", f"loop {step}", f"loop {step % 3 + 1}")
            for step in (1, 2, 3)
        ),
        *(make_row("ICD9CM", f"deep {step}", f"deep {step + 1}") for step in range(11)),
        make_row("ICD9PROC", "39.61", "39", ("CCSPROC", "p"), ("CCSCM", "a")),
        make_row("ICD9PROC", "39", "428"),
        make_row("ICD9PROC", "42.80", None, ("CCSPROC", "q")),
        *(
            make_row("ATC", "ABCDE"[:level], "ABCDE"[: level - 1] or None)
            for level in range(1, 6)
        ),
        make_row("ATC", "Z3", "Z2"),
        make_row("ATC", "Z2", "no row"),
        *(
            make_row("ATC", f"ring {step}", f"ring {step % 4 + 1}")
            for step in (1, 2, 3, 4)
        ),
        make_row(
            "RxNorm",
            "r2",
            None,
            ("ATC", "Z3"),
            ("ATC", "ABCDE"),
            ("ATC", "ABC"),
            ("ATC", "AB"),
        ),
        make_row(
            "NDC",
            "001",
            None,
            ("ATC", "ABCDE"),
            ("ATC", "ABCD"),
            ("RxNorm", "r1"),
            ("RxNorm", "r1"),
        ),
        make_row(
            "NDC",
            "002",
            None,
            ("ATC", "Z3"),
            ("ATC", "ABC"),
            ("RxNorm", "r1"),
            ("RxNorm", "r2"),
        ),
        make_row(
            "NDC",
            "003",
            None,
            ("ATC", "AB"),
            ("ATC", "unlisted"),
            ("ATC", "ring 1"),
            ("RxNorm", None),
        ),
        make_row("NDC", "004", None, ("ATC", "Z3")),
        make_row("NDC", "005"),
        make_row("NDC", "never used", None, ("RxNorm", "r3")),
    ]


def _make_inference_log(rng):
    rows = []
    for prediction_id in range(900):
        task = rng.choice(["binary", "binary", "multiclass", "multilabel"])
        run_name = rng.choice(["a", "a", "b", "pure"])
        probabilities = [
            0.0,
            -0.0,
            0.3,
            0.5,
            0.7,
            1.0,
            1e-60,
            *(rng.random() for _ in range(12)),
        ]
        invalid_values = rng.choice([[]] * 12 + [[None], [NAN], [1.5], [INF]])
        rows.append(
            {
                "prediction_id": prediction_id,
                "run_name": run_name,
                "task": task,
                "epoch_no": rng.randint(1, 2),
                "split_name": "val" if run_name == "b" else rng.choice(["val", "test"]),
                "batch_no": rng.randint(0, 3),
                "person_id": rng.randint(0, 9),
                "y_true": (
                    0
                    if run_name == "pure"
                    else rng.choice([0, 0, 0, 1, 1, 1, None, -1, 7])
                ),
                "y_prob": rng.choice(invalid_values or probabilities),
                "logits": rng.choice(
                    [
                        None,
                        [],
                        *[
                            rng.choices([-4000.0, 0.5, 1.0, 4000.0], k=3)
                            + invalid_values
                        ]
                        * 9,
                    ]
                ),
                "true_labels": rng.choice(
                    [None, [], [0], [0, 0, 2], [1, 2], [None, 1], [-1, 99]]
                ),
                "label_probs": rng.choice(
                    [
                        None,
                        [],
                        *[
                            rng.choices(probabilities, k=rng.randint(3, 5))
                            + invalid_values
                        ]
                        * 9,
                    ]
                ),
            }
        )
    return (
        rows + rows[:60] + [next(row for row in rows if row["task"] == "binary")] * 450
    )


def _make_recordings(rng):
    def make_noise(length):
        return [rng.randint(-32768, 32767) for _ in range(length)]

    signals = [
        None,
        [],
        make_noise(31),
        make_noise(32),
        make_noise(129),
        make_noise(130),
        make_noise(2999),
        [4] * 3100,
        make_noise(3100) + [None],
    ]
    signals += [
        make_noise(length) for length in (3000, 3049, 3050, 3500, 3101, 3100, 3100)
    ] + [[0] * 3050 + [9]]
    labels = [0] * 9 + [0, 1, 1, 0, 1, None, 2, 0]
    return [
        {"record_id": i, "label": label, "samples": signal}
        for i, (label, signal) in enumerate(zip(labels, signals))
    ]


def _make_molecules(rng):
    rows = []
    for graph_id in range(40):
        n_atoms = rng.choice([0, 1, 2, 5, 9])
        endpoints = [*range(n_atoms)] * 5 + [None, -1, n_atoms]
        edges = [
            {"src": rng.choice(endpoints), "dst": rng.choice(endpoints)}
            for _ in range(rng.randint(0, 12))
        ]
        if graph_id % 2:
            edges += [{"src": edge["dst"], "dst": edge["src"]} for edge in edges] + [
                None
            ]
        atoms = rng.choices([0, 1, 2, 6, 7, -1, None], k=n_atoms)
        label = rng.choice([0, 0, 1, 1, None, 2])
        rows.append(
            {
                "graph_id": graph_id,
                "label": label,
                "atoms": atoms if graph_id % 9 else None,
                "edges": edges or None,
            }
        )
    return rows


def _make_images():
    rng = np.random.default_rng(7)

    def make_png(height, width, channels, **options):
        return encode_png(
            rng.integers(0, 256, (height, width, channels), np.uint8), **options
        )

    valid_png = make_png(30, 26, 1, filters=[4])
    files = {
        "train/NORMAL/a b%20.png": valid_png,
        "train/NORMAL/copy.PNG": valid_png,
        "train/PNEUMONIA/colour.dat": make_png(25, 40, 3, filters=range(5)),
        "train/PNEUMONIA/dot.png": make_png(1, 1, 1),
        "val/NORMAL/interlaced.png": make_png(9, 5, 3, filters=[3, 1], interlaced=True),
        "val/normal/other class.png": make_png(8, 8, 1, filters=[2]),
        "val/PNEUMONIA/alpha.png": make_png(8, 8, 4),
        "val/PNEUMONIA/cut off.png": valid_png[:-3],
        "te st%41/É=1/notes.txt": b"not an image",
        "test/NORMAL/empty.png": b"",
        "test/NORMAL/_hidden.png": valid_png,
        "test/NORMAL/too/deep.png": valid_png,
        "test//nameless.png": valid_png,
        "shallow.png": valid_png,
    }
    return [{"file_path": path, "content": content} for path, content in files.items()]


def _make_documents(rng):
    words = [
        "Dose.",
        "dose",
        "B-12",
        "ÉCHO",
        "x y",
        "42",
        "...",
        "～",
        "\U0001f600",
        "“quoted”",
        "it's",
    ]
    separators = [" ", " ", " ", "  ", "\t", "\v", "\f", "\n", "\r\n", " \n"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n))
        for n in (1, 5, 40, 40, 300, 900)
    ]
    return [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([None, "", "1, 2", *texts, texts[3]])
    ]


def _make_embeddings(rng):
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(90)]
    samples = [(rng.choice([0, 0, 1, 2, None]), vector) for vector in vectors] + [
        (0, vectors[0])
    ] * 45
    samples += [
        (1, [4 * x for x in vectors[1]]),
        (3, vectors[2]),
        (3, vectors[3]),
        (2, [0.0] * 64),
    ]
    samples += [
        (4, [sign * x for x in vector]) for vector in vectors[4:6] for sign in (1, -1)
    ]
    samples += [
        (5, invalid_vector)
        for invalid_vector in (
            None,
            [],
            [1.0] * 63,
            *([1.0] * 63 + [last] for last in (None, NAN, -INF)),
        )
    ]
    ids = rng.sample(range(1000), len(samples))
    return [
        {"vec_id": vec_id, "label": label, "embedding": vector}
        for vec_id, (label, vector) in zip(ids, samples)
    ]
