"""Tests that customer matching handles spelling variants and keeps household members distinct. All data is synthetic."""

from datetime import date

import pytest

from stallbook.identity.matching import external_customer_matches
from stallbook.model import CUSTOMER, EXT_CUSTOMERS, UNKNOWN_BIRTHDAY
from tests.builders import customer, write_tables


def run_customer_matching(spark, folder, existing, incoming):
    matches = external_customer_matches(
        spark, write_tables(folder, {CUSTOMER: existing, EXT_CUSTOMERS: incoming})
    ).collect()
    assert len(matches) == len({row.source_customer_id for row in matches})
    return {
        row.source_customer_id: (
            row.warehouse_customer_id,
            row.matched_on,
            row.ambiguous,
        )
        for row in matches
    }


def test_matches_name_variants_but_not_different_people(spark, tmp_path):
    names = ["Zoé Birch", "Yuliya Zhukova", "Marta Linden", "Otto Alder", "Nina Rowan"]
    existing = [
        customer(customer_id, customer_name=name)
        for customer_id, name in enumerate(names, start=1)
    ]
    existing.append(
        customer(
            6,
            customer_name="Sam Ash",
            customer_birthday=UNKNOWN_BIRTHDAY,
            customer_email="",
        )
    )

    def make_variant(customer_id, base_id, name, **overrides):
        return (
            existing[base_id - 1]
            | {"customer_id": customer_id, "customer_name": name, "customer_email": ""}
            | overrides
        )

    incoming = [
        make_variant(11, 1, "ZOE BIRCH ", customer_email="Customer1@example.test"),
        make_variant(12, 2, "Юлия Жукова"),
        make_variant(13, 3, "Marta Lindne", customer_address=None),
        make_variant(14, 4, "Otto Maple"),
        make_variant(15, 5, "Nina Rowan", customer_email="customer5@example.test"),
        make_variant(
            16,
            5,
            "Pavel Rowan",
            customer_email="customer5@example.test",
            customer_birthday=date(1999, 9, 9),
        ),
        make_variant(
            17, 6, "Sam Ash", customer_address="Elsewhere", customer_email=" "
        ),
        {"customer_id": 18},
    ]
    assert run_customer_matching(spark, tmp_path, existing, incoming * 2) == {
        11: (1, "name and email", False),
        12: (2, "name, birthday and address", False),
        13: (3, "similar name and birthday", False),
        14: (4, "given name, birthday and address", False),
        15: (5, "same key", False),
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_tied_candidates_produce_one_ambiguous_match(spark, tmp_path):
    existing = [
        customer(1, customer_id=i, customer_email=f"{i}@example.test")
        for i in range(5, 900)
    ]
    assert run_customer_matching(spark, tmp_path, existing, [customer(1)]) == {
        1: (5, "name, birthday and address", True)
    }


def test_duplicate_natural_key_is_ambiguous(spark, tmp_path):
    existing = [customer(1), customer(1, customer_id=7), customer(2)]
    expected = {1: (1, "same key", True), 2: (2, "same key", False)}
    assert (
        run_customer_matching(spark, tmp_path, existing, [customer(1), customer(2)])
        == expected
    )


def test_rejects_weak_matches_and_normalizes_special_letters(spark, tmp_path):
    existing = [
        customer(1, customer_name="Sam Ash", customer_email=""),
        customer(2, customer_name="Anna Roe"),
        customer(3, customer_name="Lukasz Weiss"),
        customer(4, customer_name="Soren Doric"),
    ]
    incoming = [
        customer(11, customer_name="Sam Ash", customer_email=""),
        existing[0],
        customer(2, customer_name="Boris Quill", customer_email=None),
        customer(
            3, customer_name="Łukasz Weiß", customer_email=None, customer_address=None
        ),
        customer(
            4, customer_name="Søren Đorić", customer_email=None, customer_address=None
        ),
    ]
    assert run_customer_matching(spark, tmp_path, existing, incoming) == {
        1: (1, "name, birthday and address", False),
        3: (3, "name and birthday", False),
        4: (4, "name and birthday", False),
    }
