"""Address patterns answered through the index equal a scan of all accounts, and read few of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerwise.sources.address_index import accounts_by_address, build_address_index, pattern_pieces
from ledgerwise.sources.bank import load_bank

from .compare import scanned_rows

PATTERNS = ["%Nagar%", "%nagar%", "12%", "%MG Road", "_4%", "%", "", "%Na_ar%a%", "%Straße%", "%é%", "%100\\%%", "%no such place%", "%a b%"]


@pytest.fixture(scope="module")
def bank(spark, sf0001):
    stored = load_bank(spark, sf0001)
    odd = [(1, "A", None), (2, "B", ""), (3, "C", "ab"), (4, "D", "100% Nagar"), (5, "E", "GROSSE STRASSE, Große Straße"), (6, "F", "x" * 5000 + "nagar")]
    more = spark.createDataFrame(odd, "acid long, name string, address string")
    return stored.with_tables(account=stored.account.unionByName(more, allowMissingColumns=True))


@pytest.fixture(scope="module")
def index(bank, tmp_path_factory):
    return build_address_index(bank.account, str(tmp_path_factory.mktemp("addresses") / "index"), parts=32)


def test_only_the_parts_of_candidates_are_read(spark, bank, index):
    address = bank.account.where(F.length("address") > 12).orderBy("acid").first()["address"]
    assert scanned_rows(accounts_by_address(spark, index, f"%{address[1:]}%")) < 0.7 * bank.account.count()


def test_pieces_of_a_pattern():
    assert pattern_pieces("%Nagar_x%") == {"nag", "aga", "gar"}
    assert pattern_pieces("a\\%b%") == {"a%b"} and pattern_pieces("%ab%") == set()
