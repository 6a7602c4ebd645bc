"""Account numbers inside running text."""

from __future__ import annotations

import pytest

from vitrina.llm.personal_data import find_spans

# Example numbers from public documentation, in sentences made up for the test.
GERMAN, BRITISH = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"


@pytest.mark.parametrize("text, number", [
    (f"IBAN {GERMAN} Please pay", GERMAN),
    (f"IBAN: {GERMAN} BIC COBADEFF 2024", GERMAN),
    (f"IBAN number: {GERMAN}", GERMAN),
    (f"iban of the payee: {BRITISH} 15 May", BRITISH),
    (f"IBAN {GERMAN}", GERMAN),
    ("IBAN DE88370400440532013000 Please pay", None),
])
def test_account_numbers_in_text(text, number):
    found = [text[a:b] for a, b, kind in find_spans(text) if kind == "iban"]
    assert found == ([number] if number else [])
