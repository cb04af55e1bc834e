import re

from airspark.llm.surrogates import FEMALE, MALE, assign, replace_personal_data

from tests.llm.conftest import ODD_TEXTS

# Invented people, numbers and tokens.
ROWS = [
    (1, "Call Mr. Smith at +1 (361) 555-8283, or write to J.Doe@Mail.example.com."),
    (2, "Mary Smith met John Miller. j.doe@mail.example.com, from 10.2.33.244."),
    (3, "Card 4111 1111 1111 1111 is 4111111111111111; number 123-45-6789; token = \"747e8edd6430861f24c6911d38d6f174e76a63b3\""),
    (4, "No data here: version 1.2.3 of 2024-01-02, 12,000 items, Smith."),
]


def test_entities_keep_type_layout_and_identity(docs):
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(docs(ROWS), "key").collect()}
    for old in ("361", "8283", "Doe", "doe@", "John", "Mary", "Miller", "10.2.33.244", "4111", "123-45", "747e8edd"):
        assert not any(old in text for text in got.values()), old
    name, mail = re.fullmatch(r"Call Mr\. (\p{Lu}\w+)".replace(r"\p{Lu}", "[A-Z]")
                              + r" at \+\d \(\d{3}\) \d{3}-\d{4}, or write to (\S+@\S+\.com)\.", got[1]).groups()
    woman, same, man, mail_2 = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \w+\. (\S+@\S+\.com), from \d\d\.\d\.\d\d\.\d{3}\.", got[2]).groups()
    assert woman in FEMALE and man in MALE and same == name and mail_2 == mail
    spaced, plain = re.search(r"Card ([\d ]+) is (\d+);", got[3]).groups()
    assert spaced.replace(" ", "") == plain and re.search(r'token = "[0-9a-f]{40}"', got[3])
    assert got[4] == ROWS[3][1]


def test_tokens_in_capitals_and_phone_numbers_in_any_grouping(docs):
    # Invented tokens and numbers.
    token = "9233a8ec6430861f24c6911d38d6f174e76a63b3"
    mixed = "9233A8ec6430861F24c6911d38D6f174"
    phones = ["+17435553824", "+1 743 555 3824", "+49 170 1234567", "+33 1 23 45 67 89", "+49 (0)30 123456-78"]
    rows = [(1, f'TOKEN = "{token.upper()}"'), (2, f'token = "{token}"'), (3, f"is {mixed}"),
            *((10 + i, f"Call {p}, or 12 others.") for i, p in enumerate(phones)), (20, "Call +1 743 555 3824 12 times."), (21, "Only +1234567.")]
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(docs(rows), "key").collect()}
    small = re.fullmatch('token = "([0-9a-f]{40})"', got[2])[1]
    assert small != token and got[1] == f'TOKEN = "{small.upper()}"'
    assert re.fullmatch("is [0-9A-Fa-f]{32}", got[3]) and mixed not in got[3]
    for i, phone in enumerate(phones):
        new = re.fullmatch(r"Call (.*), or 12 others\.", got[10 + i])[1]
        assert new != phone and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", phone)
    assert re.sub(r"\D", "", got[10]) == re.sub(r"\D", "", got[11])
    assert got[20] == got[11].replace(", or 12 others.", " 12 times.") and got[21] == dict(rows)[21]


def test_different_entities_stay_different(spark):
    names = [(kind, f"{a}{b}") for kind in ("family", "ip") for a in "ABCDEFGHIJ" for b in "abcdefghijklmnopqrstuvwxyz"]
    names = [(k, n) if k == "family" else (k, f"1.2.{ord(n[0]) % 10}.{ord(n[1]) % 10}") for k, n in names]
    entities = spark.createDataFrame(sorted(set(names)), "kind string, entity string")
    got = assign(entities, "key").collect()
    assert len(got) == entities.count() == len({(r["kind"], r["surrogate"]) for r in got})
    assert not {(r["kind"], r["surrogate"]) for r in got} & set(names)


def test_odd_texts_stay_and_repeated_rows_agree(docs):
    rows = [*enumerate(ODD_TEXTS), (None, ROWS[0][1]), (None, ROWS[0][1]), (7, ROWS[0][1])]
    got = replace_personal_data(docs(rows).selectExpr("*", "1 as mention", "2 as place"), "key").collect()
    assert {(r["doc_id"], r["text"]) for r in got if r["replaced"] == 0} == set(enumerate(ODD_TEXTS))
    assert len({r["text"] for r in got if r["replaced"]}) == 1 and len(got) == len(rows)
    assert replace_personal_data(docs([]), "key").collect() == []
