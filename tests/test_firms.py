"""Tests for fuzzy name matching (against all-pairs comparison) and account entity resolution."""

from itertools import combinations
from random import Random

import pytest

from duebook.operators.similarity import find_similar_texts
from duebook.plans import network
from tests.builders import account, relation
from tests.compare import collect_rows


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def misspell(rng, text):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "crowded"), [(1, 3), (2, 3), (2, 1_000), (3, 10)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_splitting(
    spark, max_edits, crowded
):
    rng = Random(6)
    base_texts = [
        "",
        "ab",
        "abababab",
        "aaaaaaaaaa",
        "ak gida ltd",
        "ok gida ltd",
        "ltd ak gida",
    ]
    texts = sorted(
        {misspell(rng, base_text) for base_text in base_texts for _ in range(50)}
    )
    distances = {pair: edit_distance(*pair) for pair in combinations(texts, 2)}

    texts_df = spark.createDataFrame([(text,) for text in texts], ["text"])
    actual = collect_rows(find_similar_texts(texts_df, max_edits, crowded))
    assert sorted((*sorted(pair), distance) for *pair, distance in actual) == [
        (*pair, distance)
        for pair, distance in distances.items()
        if distance <= max_edits
    ]


def test_compares_normalized_names_and_pairs_all_exact_matches(spark, make_books):
    names = {
        "A": " IŞIK GIDA İÇ ",
        "B": "ışık gıda iç",
        "C": "isik gdia ic",
        "D": "ÉÉÉ",
        "E": "ééé",
        "F": "  ",
        "G": "",
        "H": None,
        "I": "x",
    }
    shop_ids = [f"S{i:03d}" for i in range(230)]
    names |= dict.fromkeys(shop_ids, "Perakende")
    rows = [
        account(account_id, lang_code="TR", account_name=name)
        for account_id, name in names.items()
    ]
    excluded_rows = [
        account("V", 1, lang_code="TR", account_name="x"),
        account("W", lang_code="tr", account_name="x"),
    ]
    books = make_books(account_descriptions=rows + rows[:3] + excluded_rows)
    assert collect_rows(network.similar_account_names(spark, books)) == [
        ("A", "B", 0),
        ("A", "C", 2),
        ("B", "C", 2),
        *((*pair, 0) for pair in combinations(shop_ids, 2)),
    ]


def test_links_accounts_on_matching_attributes_unless_others_conflict(
    spark, make_books
):
    # Synthetic data: account ID -> (type, name, tax number, street).
    accounts = {
        "A1": (3, "Akdere Gıda Ltd.", "T1", "Elma Sok. 1"),
        "A2": (3, "AKDERE GDA LTD.", "T1", "Armut Sok. 2"),
        "A3": (1, None, "T1", "Armut Sok. 2"),
        "A4": (1, "Akdere Gıda Ltd", None, "Elma Sok. 1"),
        "B1": (1, "Bozkır Tekstil", "T2", "Kiraz Sok. 3"),
        "B2": (1, "Bozkir Tekstil", None, None),
        "namesake1": (3, "Merkez Eczanesi", "T3", "Erik Sok. 4"),
        "namesake2": (3, "Merkez Eczanesi", "T4", "Dut Sok. 5"),
        "no_number1": (3, "Çamlık Fırını", "0000", "Nar Sok. 6"),
        "no_number2": (3, "Yıldız Berber", "0000", "Ayva Sok. 7"),
        "S1": (3, "Kardelen", None, "Pasaj 9"),
        "S2": (3, "Kardelan", None, "Pasaj 9"),
        "one_letter_off1": (3, "Akın Un", None, None),
        "one_letter_off2": (3, "Ekin Un", None, None),
        "neighbour1": (3, "Ak Un", "", "Han 8"),
        "neighbour2": (3, "Ok Un", "", "Han 8"),
    }
    indexed_accounts = list(enumerate(accounts.items()))
    books = make_books(
        account_master=[
            account(account_id, account_type)
            for account_id, (account_type, *_) in accounts.items()
        ],
        account_descriptions=[
            account(account_id, account_type, lang_code="TR", account_name=name)
            for account_id, (account_type, name, *_) in accounts.items()
        ],
        account_profiles=[
            account(account_id, row[0], address_link_id=link_id)
            for link_id, (account_id, row) in indexed_accounts
        ],
        account_addresses=[
            {"address_link_id": link_id, "tax_number": row[2], "address": row[3]}
            for link_id, (_, row) in indexed_accounts
        ],
        account_relations=[
            relation("A3", "A2"),
            relation("A3", "A2"),
            relation("A4", "namesake1"),
        ],
    )
    firms_df = network.resolve_duplicate_accounts(spark, books)
    assert collect_rows(
        firms_df, "account_id", "firm_account_id", "firm_size", "evidence", "proposal"
    ) == [
        ("A1", "A1", 4, "tax_number and name", "keep"),
        ("A2", "A1", 4, "tax_number and name", "merge"),
        ("A3", "A1", 4, "tax_number and address", "related"),
        ("A4", "A1", 4, "name and address", "add_relation"),
        ("B1", "B1", 2, "name", "keep"),
        ("B2", "B1", 2, "name", "merge"),
        ("S1", "S1", 2, "name and address", "keep"),
        ("S2", "S1", 2, "name and address", "merge"),
    ]
