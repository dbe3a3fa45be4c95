"""Generate a small registry with many edge cases. All people, documents and phone numbers are synthetic.

It covers nulls, blanks, duplicates, reused and extreme IDs, long strings, non-BMP code points, tied and
boundary timestamps, and data skew: one passport, one family and one birth date each cover a large share of rows.
"""

from __future__ import annotations

import datetime
import json
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import add_typos
from twinsift.functions.fields import NAME_FIELDS
from twinsift.functions.text import STANDARD_LETTER_MAP
from twinsift.sources.schemas import TABLE_SCHEMAS

FIRSTNAMES = [
    "Иван",
    "Ян",
    "Анна",
    "Алёна",
    "Пётр",
    "Сергей",
    "Мария",
    "Константин",
    "Я",
    "Ivan",
]
LASTNAMES = [
    "Иванов",
    "Иванова",
    "Ли",
    "Щербаков",
    "Орлов",
    "Чайковский",
    "Соколова",
    "Ким",
]
PATRONYMICS = ["Иванович", "Петровна", "Ильич", "Сергеевич"]
LETTER_MAP = {
    convert_case(letter): latin
    for letter, latin in STANDARD_LETTER_MAP.items()
    for convert_case in (str.lower, str.upper)
}
HOT_PASSPORT = "7777777777"

_START = datetime.datetime(2025, 3, 3, tzinfo=datetime.UTC)
_MINUTE = datetime.timedelta(minutes=1)
_DAY = datetime.timedelta(days=1)
_TICK = datetime.timedelta(microseconds=1)


def generate_messy_tables(
    seed: int = 7, num_people: int = 130
) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    people = [_generate_person(rng) for _ in range(num_people)]
    ids = [
        -(2**63),
        -5,
        0,
        2**63 - 1,
        *range(2**53, 2**53 + num_people),
        *range(1, 3 * num_people),
    ]
    person_by_id = {id_: rng.choice(people) for id_ in ids}

    passengers = [
        (id_, *_generate_record(rng, person)) for id_, person in person_by_id.items()
    ]
    passengers += [
        (rng.choice(ids), *_generate_record(rng, rng.choice(people)))
        for _ in range(num_people // 3)
    ]
    documents = [
        (id_, *_generate_document(rng, person))
        for id_, person in person_by_id.items()
        for _ in range(rng.randint(0, 4))
    ]
    documents += [
        (rng.choice([None, 1, 10**12]), *_generate_document(rng, rng.choice(people)))
        for _ in range(num_people // 2)
    ]
    arrival_times = sorted(
        _START + rng.randrange(8) * _DAY + rng.randrange(-6, 6) * 20 * _MINUTE
        for _ in range(5 * num_people)
    )

    return {
        "passengers": _add_duplicates(rng, passengers),
        "passenger_documents": _add_duplicates(rng, documents),
        "passenger_lines": _lines(
            rng,
            ["id", *NAME_FIELDS, "birthDate", "phoneNumber"],
            passengers,
            arrival_times,
        ),
        "document_lines": _lines(
            rng, ["passengerId", "docType", "docNumber"], documents, arrival_times
        ),
        "registrations": _add_duplicates(
            rng, _generate_registrations(rng, people[: num_people // 6], arrival_times)
        ),
        "passenger_changes": _add_duplicates(
            rng,
            _generate_changes(
                rng, people, [*rng.sample(ids, num_people // 2), 1, 10**12, 10**13]
            ),
        ),
        "reviewed_pairs": _generate_reviews(rng, person_by_id),
        "document_changes": _add_duplicates(
            rng, _generate_document_changes(rng, documents, num_people)
        ),
        "name_dictionary": [
            (
                spelling,
                field,
                (
                    "female"
                    if spelling.endswith("а")
                    else rng.choice(["male", "male", "unisex"])
                ),
            )
            for field, spellings in zip(
                NAME_FIELDS, (FIRSTNAMES, LASTNAMES, PATRONYMICS), strict=True
            )
            for spelling in [*spellings, "Ким Ли"]
        ],
        "letter_map": list(LETTER_MAP.items()),
    }


def write_tables(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write every registry table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_person(rng: random.Random) -> tuple:
    name = [
        rng.choice(FIRSTNAMES),
        rng.choice(LASTNAMES),
        rng.choice([*PATRONYMICS, ""]),
    ]
    if rng.random() < 0.6:
        name = [add_typos(rng, name[0], 2, "абвгде"), "Иванов", "Ильич"]
    if rng.random() < 0.03:
        name[rng.randrange(3)] = "вставленный текст " * 20
    birth_date = (
        datetime.date(1980, 2, 29) + rng.choice([0, rng.randrange(9000)]) * _DAY
    )
    passport = HOT_PASSPORT if rng.random() < 0.5 else f"{rng.randrange(1, 300):05d}"
    return *name, birth_date, f"0055500{rng.randrange(150):04d}", passport


def _generate_record(rng: random.Random, person: tuple) -> tuple:
    *name, birth_date, phone, _ = person
    field_index = rng.randrange(3)
    pos = rng.randrange(3)
    text = name[field_index]
    match rng.randrange(15):
        case 0 | 1 | 2:
            name[0] = add_typos(rng, name[0], rng.randint(1, 3))
        case 3:
            name = [add_typos(rng, value, 1) for value in name]
        case 4 | 5:
            name[field_index] = add_typos(rng, text, rng.randint(1, 2))
        case 6:
            name[field_index] = text[:pos] + text[pos : pos + 2][::-1] + text[pos + 2 :]
        case 7:
            rng.shuffle(name)
        case 8:
            name[field_index] = rng.choice(
                [
                    text.upper(),
                    f"\xa0{text}\t ",
                    unicodedata.normalize("NFD", text),
                    text.replace("о", "o"),
                ]
            )
        case 9:
            name = [
                "".join(LETTER_MAP.get(letter, letter) for letter in value).title()
                for value in name
            ]
        case 10:
            name[1] = rng.choice(LASTNAMES)
        case 11:
            name[0], name[2] = (
                rng.choice([value, value[:1], f"{value[:1]}."])
                for value in (name[0], name[2])
            )
    date_typos = [
        birth_date + _DAY,
        datetime.date(birth_date.year, min(birth_date.day, 12), birth_date.month),
    ]
    birth_date = rng.choice(
        [
            *[birth_date] * 12,
            *date_typos,
            datetime.date(1990, 1, 1),
            datetime.date(1201, 1, 1),
        ]
    )
    phone = rng.choice([*[phone] * 6, f"+{phone[:3]} ({phone[3:]})", "00000000000", ""])
    return tuple(
        None if rng.random() < 0.03 else value for value in (*name, birth_date, phone)
    )


def _generate_document(rng: random.Random, person: tuple) -> tuple:
    doc_number = person[-1]
    return (
        rng.choice([*["passport"] * 12, "id_card", "id_card", "Passport", None]),
        rng.choice(
            [
                *[doc_number] * 12,
                add_typos(rng, doc_number, 1, "019"),
                "0000000000",
                "0000000000",
                "",
                "нет",
                None,
            ]
        ),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 10)
    )
    rng.shuffle(rows)
    return rows


def _lines(
    rng: random.Random,
    keys: list[str],
    rows: list[tuple],
    arrival_times: list[datetime.datetime],
) -> list[tuple]:
    lines = []
    for line_number, row in enumerate(_add_duplicates(rng, rows)):
        payload = {
            key: rng.choice([*[value] * 60, 1.5, "x", [value], 2**63])
            for key, value in zip(keys, row, strict=True)
        }
        line = json.dumps(payload, default=str, ensure_ascii=rng.random() < 0.5)
        # Some lines are corrupted on purpose.
        lines.append(
            (
                line_number,
                rng.choice(arrival_times),
                rng.choice([*[line] * 60, None, "", line[:-3], line * 2, f"[{line}]"]),
            )
        )
    return lines


def _generate_registrations(
    rng: random.Random, people: list[tuple], arrival_times: list[datetime.datetime]
) -> list[tuple]:
    delays = [
        *(minutes * _MINUTE for minutes in (0, 0, 0, 20, 20, 60, 60, 200)),
        _TICK,
        _DAY,
        -_DAY,
        _DAY + _TICK,
        -90 * _DAY,
    ]
    rows = []
    for registration_id, received_at in zip(
        rng.sample(range(-50, 10**6), len(arrival_times)), arrival_times, strict=True
    ):
        person = rng.choice(people)
        registered_at = (
            None if rng.random() < 0.03 else received_at - rng.choice(delays)
        )
        agency = rng.choice(["north", "north", "south", "unknown", None])
        rows.append(
            (
                registration_id,
                registered_at,
                received_at,
                agency,
                *_generate_record(rng, person),
                *_generate_document(rng, person),
            )
        )
    return rows


def _generate_changes(
    rng: random.Random, people: list[tuple], ids: list[int]
) -> list[tuple]:
    rows = []
    for change_id in range(3 * len(ids)):
        is_deleted = rng.random() < 0.25
        record = (
            (None,) * 5
            if is_deleted and rng.random() < 0.8
            else _generate_record(rng, rng.choice(people))
        )
        rows.append(
            (
                change_id,
                rng.choice(ids),
                _START + rng.randrange(4) * _DAY,
                is_deleted,
                *record,
            )
        )
    return rows


def _generate_document_changes(
    rng: random.Random, documents: list[tuple], sample_size: int
) -> list[tuple]:
    sampled_documents = rng.sample(
        [row for row in documents if row[0] is not None], sample_size
    )
    rows = []
    for change_id, (passenger_id, doc_type, doc_number) in enumerate(
        rng.choices(sampled_documents, k=2 * sample_size)
    ):
        old_number, new_number = (
            rng.choice(
                [None, doc_number, doc_number, rng.choice(documents)[2], HOT_PASSPORT]
            )
            for _ in range(2)
        )
        rows.append(
            (
                change_id,
                passenger_id,
                _START + rng.randrange(3) * _DAY,
                doc_type,
                old_number,
                new_number,
            )
        )
    return rows


def _generate_reviews(
    rng: random.Random, person_by_id: dict[int, tuple]
) -> list[tuple]:
    sorted_ids = sorted(person_by_id, key=person_by_id.get)
    pairs = [
        rng.sample(sorted_ids[pos : pos + 4], 2) for pos in range(len(sorted_ids) - 4)
    ] + [[1, 1], [2, 10**12]]
    rows = []
    for review_id, (left_id, right_id) in enumerate(pairs):
        is_match = person_by_id[left_id] == person_by_id.get(right_id)
        rows.append(
            (
                review_id,
                left_id,
                right_id,
                rng.choice([*[is_match] * 20, not is_match, None, None]),
            )
        )
    return rows
