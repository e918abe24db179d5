"""Pseudonyms keep formats and checks, stay linked, and are one to one. All personal data here is made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.llm.texts import SCHEMA, documents
from tillroll.llm.pseudonyms import iban_valid, luhn, permute, pseudonym, pseudonymise, replace_personal_data

KEY = b"made-up key"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


# Made-up values in the formats that real ones have.
VALUES = {
    "card": ["4111 1111 1111 1111", "5500-0000-0000-0004", "378282246310005"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "ES91 2100 0418 4502 0005 1332"],
    "date": ["2011-02-28", "31.12.1999", "01/02/2003", "12/25/1980"],
    "ip": ["192.168.0.1"],
    "phone": ["+1 212-555-0188", "(415) 555-0132", "+12125550188", "+44 7911 123456", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "+55 11 91234-5678", "+45 12 34 56 78", "+49 151-123-4567"],
    "ssn": ["123-45-6789"],
    "email": ["jane.doe@example.org"],
}


@pytest.mark.parametrize(("kind", "value"), [(k, v) for k, vs in VALUES.items() for v in vs])
def test_format_and_checks_hold(kind, value):
    new, [(found, pseudo)] = replace_personal_data(f"Call {value}, please", KEY)
    assert found == kind and new == f"Call {pseudo}, please" and pseudo != value
    shape = lambda s: re.sub("[0-9]", "0", s)
    plain = re.sub("[^A-Z0-9]", "", pseudo)
    if kind not in ("email", "iban", "ip"):
        assert shape(pseudo) == shape(value)
    assert kind != "card" or luhn(plain)
    assert kind != "iban" or (iban_valid(plain) and len(pseudo) == len(value))
    assert kind != "email" or pseudo.endswith("@example.org")
    assert replace_personal_data(pseudo, KEY)[1], "a pseudonym is a valid value, too"


def test_dates_are_one_to_one_and_spellings_agree():
    days = [dt.date(2000, 1, 1) + dt.timedelta(i) for i in range(2000)]
    assert len({pseudonym("date", d.isoformat(), KEY) for d in days}) == len(days)
    a, b = pseudonym("date", "2011-12-09", KEY), pseudonym("date", "09.12.2011", KEY)
    assert a.split("-") == b.split(".")[::-1]
    assert len({re.sub("[ -]", "", pseudonym("card", c, KEY)) for c in ("4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111")}) == 1


def test_what_is_no_personal_data_stays():
    text = "Order 1234567890 of 2011-13-45, card 4111 1111 1111 1112, version 1.2.3.4.5, host 300.1.1.1, sum 12.50 at 10:30: a = b @ c"
    assert replace_personal_data(text, KEY) == (text, [])


def test_an_iban_ends_where_its_country_says():
    for iban in ("ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"):
        new, found = replace_personal_data(f"{iban} BIC XYZ", KEY)
        assert [k for k, _ in found] == ["iban"] and new.endswith(" BIC XYZ") and iban not in new, iban


def test_months_may_come_first():
    first, second, iso = (pseudonym("date", d, KEY) for d in ("12/25/1980", "25/12/1980", "1980-12-25"))
    year, month, day = iso.split("-")
    assert first == f"{month}/{day}/{year}" and second == f"{day}/{month}/{year}" and int(day) > 12


def test_access_keys_need_no_digit():
    for start in ("AKIA", "ASIA"):
        text = f"first line\n{start}ABCDEFGHIJKLMNOP"  # made up
        new, [(kind, _)] = replace_personal_data(text, KEY)
        assert kind == "access_key" and new != text


def test_country_codes_stay_and_north_american_spellings_agree():
    assert pseudonym("phone", "+44 7911 123456", KEY).startswith("+44 ")
    assert pseudonym("phone", "+353 1 234 5678", KEY).startswith("+353 ")
    spellings = [re.sub(r"\D", "", pseudonym("phone", p, KEY))[-10:] for p in ("+1 212-555-0188", "(212) 555-0188", "+12125550188")]
    assert len(set(spellings)) == 1
    assert replace_personal_data("+44 7911 123456 5 times", KEY)[0].endswith(" 5 times")
    assert replace_personal_data("+1 112-555-0188", KEY)[1] == []


def test_equal_values_stay_linked_across_documents(spark):
    rows = [(1, "mail jane.doe@example.org on 2011-12-09", None, None, None), (2, "x\nJane.Doe@example.org wrote", None, None, None), (3, None, None, None, None), (4, "", None, None, None), (5, "word " * 300_000 + "123-45-6789", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "pseudonyms")
    found = {r.doc_id: r for r in pseudonymise(df, "made-up key").collect()}
    assert found[1].pseudonyms[0] == found[2].pseudonyms[0]
    assert [found[i].n_replaced for i in range(1, 6)] == [2, 1, 0, 0, 1]
    assert found[3].text is None and found[4].text == "" and "123-45-6789" not in found[5].text
    other = {r.doc_id: r.text for r in pseudonymise(df, "another made-up key").collect()}
    assert other[1] != found[1].text
    clean = spark.createDataFrame(documents(11), SCHEMA)
    assert pseudonymise(clean, "made-up key").filter("n_replaced > 0").count() == 0
    assert pseudonymise(clean.limit(0), "made-up key").collect() == []
