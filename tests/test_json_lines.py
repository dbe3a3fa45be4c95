"""Test JSON Lines validation on synthetic input, most of which is intentionally corrupt."""

from __future__ import annotations

import datetime

import pytest

from twinsift.sources.json_lines import (
    DOCUMENT_LINE_FIELDS,
    PASSENGER_LINE_FIELDS,
    parse_lines,
)
from twinsift.sources.literal import create_dataframe


def make_passenger_line(id_="1", firstname='"a"', more=""):
    return (
        f'{{"id":{id_},"firstname":{firstname},"lastname":"b","patronymic":""{more}}}'
    )


EXPECTED_REJECT_REASONS = {
    make_passenger_line(): None,
    f" \t{make_passenger_line()}\r\n": None,
    make_passenger_line(id_=str(2**63 - 1)): None,
    make_passenger_line(id_=str(-(2**63))): None,
    make_passenger_line(more=',"birthDate":null,"phoneNumber":null'): None,
    make_passenger_line(
        more=',"birthDate":"2024-02-29","ID":"x","meta":{"id":[1e999]}'
    ): None,
    make_passenger_line(more=f',"x":{"9" * 1_200}'): None,
    make_passenger_line(more=f',"x":{"[" * 20_000}{"]" * 20_000}'): None,
    make_passenger_line(more=f',"{"x" * 60_000}":1'): None,
    make_passenger_line(more=',"meta":{"k":1,"k":2}'): None,
    make_passenger_line(more=',"meta":{"k":1,"k":2,}'): "malformed",
    make_passenger_line(more=',"x":1,"x":2'): "malformed",
    make_passenger_line(more=',"x":[1 2]'): "malformed",
    make_passenger_line(more=',"x":[{]}'): "malformed",
    make_passenger_line(id_="9" * 1_200): "id",
    make_passenger_line(firstname='{"k":1,"k":2}'): "firstname",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    make_passenger_line()[:-1]: "malformed",
    f"[{make_passenger_line()}]": "malformed",
    make_passenger_line() + " x": "malformed",
    make_passenger_line() + ",1": "malformed",
    make_passenger_line() + "]": "malformed",
    make_passenger_line() + ",0] ": "malformed",
    make_passenger_line() * 2: "malformed",
    make_passenger_line(more=","): "malformed",
    make_passenger_line(more=',"id":1'): "malformed",
    make_passenger_line(more=',"\\u0069d":1'): "malformed",
    make_passenger_line(more=',"x":NaN'): "malformed",
    make_passenger_line(id_="01"): "malformed",
    make_passenger_line(firstname='"a\tb"'): "malformed",
    make_passenger_line().replace('"', "'"): "malformed",
    "{}": "id",
    make_passenger_line().replace('"id"', '"Id"'): "id",
    **dict.fromkeys(
        (
            make_passenger_line(id_=value)
            for value in ("1.0", "1e3", '"1"', "null", "true", str(2**63))
        ),
        "id",
    ),
    **dict.fromkeys(
        (
            make_passenger_line(firstname=value)
            for value in ("1", "null", "false", '["a"]', '{"v":"a"}')
        ),
        "firstname",
    ),
    **dict.fromkeys(
        (
            make_passenger_line(more=f',"birthDate":{value},"phoneNumber":5')
            for value in (
                '"2023-02-29"',
                '"2023-2-1"',
                '"0000-01-01"',
                '"2023-02-01\\n"',
                '"01.02.2023"',
                '""',
                "20230201",
            )
        ),
        "birthDate",
    ),
    make_passenger_line(more=',"phoneNumber":5'): "phoneNumber",
}


def parse_and_collect(spark, lines, fields=PASSENGER_LINE_FIELDS):
    df = create_dataframe(spark, enumerate(lines), "line_id bigint, json_line string")
    return sorted(parse_lines(df, fields).collect(), key=lambda row: row.line_id)


@pytest.fixture(scope="module")
def verdicts(spark):
    return dict(
        zip(
            EXPECTED_REJECT_REASONS,
            parse_and_collect(spark, EXPECTED_REJECT_REASONS),
            strict=True,
        )
    )


@pytest.mark.parametrize("line", EXPECTED_REJECT_REASONS)
def test_reject_reason_is_first_validation_failure(verdicts, line):
    assert verdicts[line].reason == EXPECTED_REJECT_REASONS[line]
    assert verdicts[line].json_line == (line if EXPECTED_REJECT_REASONS[line] else None)


def test_defaults_are_filled_and_escapes_decoded(spark):
    (row,) = parse_and_collect(spark, [make_passenger_line(firstname=r'" Я😀\""')])
    assert (row.firstname, row.birth_date, row.phone_number) == (
        ' Я😀"',
        datetime.date(1990, 1, 1),
        "00000000000",
    )


def test_documents_keep_leading_zeros_and_have_no_defaults(spark):
    lines = [
        '{"docNumber":"007","docType":"","passengerId":-1}',
        '{"passengerId":1,"docType":"passport"}',
    ]
    valid_row, incomplete_row = parse_and_collect(spark, lines, DOCUMENT_LINE_FIELDS)
    assert (
        valid_row.passenger_id,
        valid_row.doc_type,
        valid_row.doc_number,
        valid_row.reason,
    ) == (-1, "", "007", None)
    assert incomplete_row.reason == "docNumber"
