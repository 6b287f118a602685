import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fxledger.llm import pseudonyms

KEY = "a key made up for this test"

# All personal data below is made up for the tests.
CARD = "4111 1111 1111 1111"
NOT_A_CARD = "4111111111111112"


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def replaced(spark, texts, key=KEY):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [(r.text, r.n_replaced) for r in pseudonyms.pseudonymise(docs, key).orderBy("row.doc_id").collect()]


@pytest.mark.parametrize(
    "value, form, check",
    [
        (CARD, r"\d{4} \d{4} \d{4} \d{4}", luhn),
        ("4539578763621486", r"\d{16}", luhn),
        ("+1 (212) 555-0143", r"\+1 \(\d{3}\) \d{3}-\d{4}", None),
        ("+49 30 5550 1234", r"\+49 \d{2} \d{4} \d{4}", None),
        ("jane.doe7@mail.example.org", r"[a-z]{4}\.[a-z]{3}\d@mail\.example\.org", None),
        ("192.0.2.44", r"\d{1,3}(\.\d{1,3}){3}", lambda v: all(int(p) < 256 for p in v.split("."))),
        ("123-45-6789", r"\d{3}-\d{2}-\d{4}", None),
        ("1984-02-29", r"19\d{2}-\d{2}-\d{2}|20\d{2}-\d{2}-\d{2}", lambda v: 1957 <= date.fromisoformat(v).year <= 1984),
        ("31.12.1999", r"\d{2}\.\d{2}\.\d{4}", None),
        ("05/06/2001", r"\d{2}/\d{2}/\d{4}", None),
    ],
)
def test_stand_ins_keep_the_form_and_link_documents(spark, value, form, check):
    (first, n), (second, _), (third, m) = replaced(spark, [f"Write to {value}, please.", f"{value}\n", f"a {value} b {value}"])
    new = first[len("Write to ") : -len(", please.")]
    assert n == 1 and m == 2 and new != value
    assert re.fullmatch(form, new)
    assert check is None or check(new)
    assert second == f"{new}\n" and third == f"a {new} b {new}"


BESIDE = [
    ("{} 123", 1),
    ("{}-123", 1),
    ("{} 12/27", 1),
    ("123 {}", 1),
    ("1227 {} 123", 1),
    ("12/27 {}", 1),
    ("{} {}", 2),
    ("{} 123-45-6789", 2),
    ("5 {} 7 2001-02-03", 2),
]


@pytest.mark.parametrize("card", [CARD, "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005"])
def test_cards_are_found_beside_other_numbers(spark, card):
    (alone, _), *got = replaced(spark, [card] + [text.replace("{}", card) for text, _ in BESIDE])
    assert [n for _, n in got] == [n for _, n in BESIDE]
    assert all(new.count(alone) == text.count("{}") and card not in new for (new, _), (text, _) in zip(got, BESIDE))


NATIONAL = [
    "(212) 555-0143", "212-555-0143", "212.555.0143", "1-212-555-0143", "030 5550 1234", "(030) 5550 1234", "030/5550123",
    "0171-2345678", "01 23 45 67 89", "01.23.45.67.89", "0049 30 5550 1234", "8 (912) 345-67-89", "12/25/1985",
]


def test_national_phone_numbers_and_month_first_dates(spark):
    got = replaced(spark, [f"Call {value}, please. {CARD} {value}" for value in NATIONAL])
    for value, (new, n) in zip(NATIONAL, got):
        first = new[len("Call ") : len("Call ") + len(value)]
        assert n == 3 and value not in new and new.endswith(f" {first}")
        assert re.sub(r"\d", "0", first) == re.sub(r"\d", "0", value)
    assert 1 <= int(got[-1][0][5:7]) <= 12


def test_numbers_that_are_no_phone_numbers_stay(spark):
    texts = ["0.125 0.250 0.375", "1 000 000 000", "13/13/1985", "pages 100-200", "0-306-40615-2", "2019 2020 2021 2022 2023", "05 12", "v01.02.03"]
    assert replaced(spark, texts) == [(t, 0) for t in texts]


def test_another_key_gives_other_stand_ins(spark):
    assert replaced(spark, [CARD]) != replaced(spark, [CARD], "another key")


@pytest.mark.parametrize(
    "text",
    [None, "", "No personal data, 12 apples at 3.50.", NOT_A_CARD, "300.1.2.3", "version 1.2.3", "2001-02-30", "000-12-3456", "1234567", "a@b", "12345678901234567890123", "9" * 100_000, "x" * 200_000, "a." * 50_000, "1 " * 50_000],
)
def test_other_text_is_left_alone(spark, text):
    assert replaced(spark, [text]) == [(text, 0)]


def test_values_inside_long_and_accented_text(spark):
    text = "é" * 100_000 + f" {CARD} " + "ü" * 100_000
    ((new, n),) = replaced(spark, [text])
    assert n == 1 and len(new) == len(text) and CARD not in new


@pytest.mark.parametrize("high, low", [(21, 487), (10, 10), (7, 1)])
def test_numbers_are_permuted(spark, high, low):
    new = spark.range(high * low).select(pseudonyms.permute_number(F.col("id"), high, low, KEY).alias("n"))
    assert sorted(r.n for r in new.collect()) == list(range(high * low))


def test_characters_are_permuted(spark):
    rows = spark.range(1000).select(F.concat(F.lit("a-"), F.lpad(F.col("id").cast("string"), 3, "0")).alias("v"))
    new = {r.n for r in rows.select(pseudonyms.permute_characters(F.col("v"), KEY).alias("n")).collect()}
    assert len(new) == 1000 and all(re.fullmatch(r"[a-z]-\d{3}", v) for v in new)


def test_every_date_of_an_era_has_one_stand_in(spark):
    first = date(1985, 1, 1)
    days = [(first + timedelta(d)).isoformat() for d in range(pseudonyms.ERA)]
    rows = spark.createDataFrame([(d,) for d in days], "v string")
    assert sorted(r.n for r in rows.select(pseudonyms.stand_in(F.col("v"), KEY).alias("n")).collect()) == days


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, CARD, "kept")], "doc_id long, text string, found string")
    assert pseudonyms.pseudonymise(docs, KEY).first().row.found == "kept"
    assert pseudonyms.pseudonymise(docs.limit(0), KEY).count() == 0


@pytest.mark.parametrize("forms", [
    ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
    ["+49 170 1234567", "+49-170-123-4567", "+491701234567"],
    ["(212) 555-0143", "212-555-0143", "212 555 0143"],
    ["Jane.Doe@x.org", "jane.doe@x.org", "JANE.DOE@x.org"],
], ids=["card", "phone", "national phone", "e-mail"])
def test_a_value_is_linked_however_it_is_written(spark, forms):
    """The values are made up."""
    docs = spark.createDataFrame([(i, f"see {value} there") for i, value in enumerate(forms)], "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("row.doc_id").collect()]
    plain = {"".join(c for c in text.lower() if c.isalnum()) for text in new}
    assert len(plain) == 1
    for old, text in zip(forms, new):
        assert old not in text
        assert [c if not c.isalnum() else c.isdigit() for c in f"see {old} there"] == [c if not c.isalnum() else c.isdigit() for c in text]
