"""Test data sampled from small pools of edge-case values, so rare combinations occur often.

Only the extracts' guarantees hold: keys are non-null, and rows with the same key are exact
duplicates. The data is skewed, with one customer holding a third of the rows. All values,
including the malformed strings, are synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

from duebook.sources.schemas import (
    ADDRESS_FIELDS,
    ATTRIBUTES,
    DOCUMENT_AMOUNTS,
    DOCUMENT_DATES,
)
from tests.builders import Row, account, change, code, relation

MAX_AMOUNT = "9999999999999999.99"
ACCOUNT_IDS = [
    *(f"A{number}" for number in range(16)),
    "",
    " ",
    "a1",
    "A1 ",
    "İ:ı",
    "😀",
    "￮",
]
ACCOUNTS = [
    (account_id, type_code)
    for account_id in ["HOT", *ACCOUNT_IDS]
    for type_code in (3, 1)
]
AMOUNTS = [None, 0, "0.01", 50, 100, 100, 100, 150, "333.33", 1000, 125000, -50, -100]
REFERENCE_NUMBERS = [
    None,
    "",
    "R9",
    "R10",
    "r9 ",
    "😀",
    "￮",
    "ABC2025000000004\n",
    "ABC２025000000005",
]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "x",
    ' "a", b ',
    "a\\",
    "one\ntwo",
    "one\r\ntwo\r",
    "\t",
    "ğİ😀",
]
SOURCES = ["Invoi"] * 6 + ["Bank", "Cash", "INVOI", "", None]
REASONS = ["", "", "DR1", "DR2", "DR3", " ", None]
HEADER_IDS = range(2**40, 2**40 + 60)
EDGE_CASE_DATES = [
    "20250230",
    "00000101",
    "2025-1-1",
    "202501",
    "20250101\n",
    "２0250101",
    "",
    "15821010",
]
EDGE_CASE_AMOUNTS = [
    "1,5",
    "1.",
    ".5",
    "+1",
    "1e3",
    " 1",
    "1\n",
    "1.234",
    "1" * 17,
    "",
    "-0.0",
    MAX_AMOUNT,
]

CODES = [
    code("source", "Invoi", "Fatura"),
    code("source", "Bank", None),
    code("source", "Cash", "Cash", "EN"),
    code("debit_reason", "", ""),
    code("debit_reason", "DR1", "Mal"),
    code("debit_reason", "DR2", "Hizmet", "tr"),
    code("process", "P1", "Satış"),
    code("process", "P2", "Export", None),
    code("process", "DR3", ""),
    code("customer_type", "1", "Bayi"),
    code("customer_type", "-2", " "),
    code("salesperson", "S1", "Ada", None),
    code("salesperson", "S10", None, None),
    code("salesperson", "S2", "Ece", None),
    code("salesperson", "", "Nobody", None),
    code("colour", "S3", "Mavi"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    """Generate rows for every extract, keyed by table name."""
    rng = Random(seed)
    documents = [_random_document(rng) for _ in range(800)]
    documents += rng.sample(documents, 20) + [documents[0]] * 30
    payments = [
        {
            **_random_account(rng),
            "payment_date": _random_date(rng),
            "amount": _random_amount(rng),
        }
        for _ in range(450)
    ]
    ledger = [
        {
            **_random_account(rng),
            "amount_debit": _random_amount(rng),
            "amount_credit": rng.choice(AMOUNTS[:10]),
        }
        for _ in range(250)
    ]
    changes = [
        _random_change(rng, change_id) for change_id in rng.sample(range(1000), 300)
    ]
    headers = [
        {
            "invoice_header_id": header_id,
            "process_code": rng.choice(["P1", "P1", "P2", "DR3", "P9", "", None]),
            "invoice_date": _random_date(rng),
            "process_description": rng.choice(TEXTS),
        }
        for header_id in [*HEADER_IDS[3:], 7, 14, 15]
    ]
    return {
        "account_transactions": _assign_ids(rng, documents, "transaction_id"),
        "payments": _assign_ids(rng, payments, "payment_id"),
        "general_ledger": _assign_ids(rng, ledger, "ledger_id"),
        "invoice_headers": headers,
        "transaction_feed": _with_duplicates(rng, changes),
        "code_definitions": CODES,
        **_generate_account_tables(rng),
    }


def _generate_account_tables(rng: Random) -> dict[str, list[Row]]:
    def sample_accounts() -> list[tuple[str, int]]:
        return [
            account_key
            for account_key in ACCOUNTS
            if account_key[0] == "HOT" or rng.random() < 0.85
        ]

    master = [
        account(
            *account_key,
            payment_term=rng.choice([None, 0, 30, 30, -5]),
            sales_channel_code=rng.choice([None, "", "WEB", "SHOP"]),
            customer_type_code=rng.choice([None, 1, 1, 1, -2, 9]),
        )
        for account_key in sample_accounts()
    ]
    relations = [
        relation(
            rng.choice(ACCOUNTS)[0],
            rng.choice(ACCOUNTS)[0],
            rng.choice([1, 1, 1, 3, 2]),
        )
        for _ in range(22)
    ]
    descriptions = [
        account(*account_key, lang_code=language, account_name=rng.choice(TEXTS))
        for account_key in sample_accounts()
        for language in rng.sample(["TR", "EN", "tr"], 2)
    ]
    profiles = [
        account(
            *account_key,
            address_link_id=rng.choice([None, *range(30)]),
            average_day_debit=rng.choice([None, 12]),
            average_due_date_debit=_random_date(rng),
            **{name: rng.choice(TEXTS) for name in ATTRIBUTES},
        )
        for account_key in sample_accounts()
    ]
    addresses = [
        {
            "address_link_id": link_id,
            **{name: rng.choice(TEXTS[:4]) for name in ADDRESS_FIELDS},
        }
        for link_id in range(24)
    ]
    assignments = [
        account(
            *account_key, representative_id=salesperson_id, start_date=_random_date(rng)
        )
        for account_key in sample_accounts()
        for salesperson_id in rng.sample(["S1", "S10", "S2", "S3", ""], 3)
    ]
    edge_case_relations = [
        relation("A2", "A2", 3),
        relation("A3", "A3"),
        relation("GONE", "LOST"),
    ]
    return {
        "account_master": [*master, account("IDLE", sales_channel_code="QUIET")],
        "account_relations": _with_duplicates(rng, relations + edge_case_relations),
        "account_descriptions": _with_duplicates(rng, descriptions),
        "account_profiles": profiles,
        "account_addresses": _with_duplicates(rng, addresses),
        "salesperson_assignments": _with_duplicates(rng, assignments),
    }


def _random_account(rng: Random) -> Row:
    if rng.random() < 1 / 3:
        return account("HOT")
    account_id = rng.choice([*ACCOUNT_IDS, "HOT", None])
    return account(account_id, rng.choice([3] * 7 + [1] * 3 + [2, None]))


def _random_amount(rng: Random) -> object:
    return rng.choice(
        [MAX_AMOUNT, f"-{MAX_AMOUNT}"] if rng.random() < 0.004 else AMOUNTS
    )


def _random_date(rng: Random) -> date | None:
    if rng.random() < 0.1:
        return rng.choice(
            [None, None, date(1, 1, 1), date(1900, 1, 1), date(9998, 12, 31)]
        )
    first_of_month = date(rng.choice([2024, 2025, 2025, 2025]), rng.randint(1, 12), 1)
    base_date = rng.choice([first_of_month] * 6 + [date(2026, 1, 1)])
    return base_date + timedelta(days=rng.choice([-1, 0, 0, 1, 2]))


def _random_document(rng: Random) -> Row:
    transaction_date = _random_date(rng)
    due_date = transaction_date and transaction_date + timedelta(
        days=rng.choice([0, 30, 30, 60])
    )
    invoice_number = f"{rng.choice(['ABC2025', 'XYZ2024'])}{rng.randrange(300):09d}"
    return {
        **_random_account(rng),
        "company_code": rng.choice(["C1", "C1", "c1", "", None]),
        "office_code": rng.choice(["O1", "O2", "", None]),
        "transaction_date": transaction_date,
        "reference_number": rng.choice([*REFERENCE_NUMBERS, *[invoice_number] * 4]),
        "ref_number": rng.choice(TEXTS),
        "payment_due_date": rng.choice([due_date, due_date, _random_date(rng)]),
        "application_id": rng.choice([*HEADER_IDS, *[None] * 15]),
        "application_code": rng.choice(SOURCES),
        "debit_reason_code": rng.choice(REASONS),
        "line_description": rng.choice(TEXTS),
        **{name: _random_amount(rng) for name in DOCUMENT_AMOUNTS},
    }


def _random_change(rng: Random, change_id: int) -> Row:
    row = _random_document(rng)
    for columns, edge_case_values in (
        (DOCUMENT_DATES, EDGE_CASE_DATES),
        (DOCUMENT_AMOUNTS, EDGE_CASE_AMOUNTS),
    ):
        for name in columns:
            value = row[name]
            text = (
                value.isoformat().replace("-", "")
                if isinstance(value, date)
                else str(value)
            )
            row[name] = None if value is None else text
            if rng.random() < 0.05:
                row[name] = rng.choice(edge_case_values)
    row["office_code"] = rng.choice(
        [row["office_code"]] * 12 + ["😀" * 10, "x" * 10 + " "]
    )
    change_type = rng.choice(["I"] * 4 + ["U"] * 6 + ["D", "D", "u", None])
    has_id = (change_type != "I") != (rng.random() < 0.05)
    changed_at = datetime(2026, 2, 16) + timedelta(minutes=20 * rng.randrange(12))
    return change(
        change_id,
        change_type,
        7 * rng.randrange(800, 900) if has_id else None,
        changed_at=rng.choice(
            [changed_at] * 8 + [None, datetime(1969, 12, 31, 23, 30)]
        ),
        received_at=changed_at
        + timedelta(hours=1, microseconds=rng.choice([-1, 0, 1])),
        **row,
    )


def _assign_ids(rng: Random, rows: list[Row], id_column: str) -> list[Row]:
    """Assign shuffled, non-contiguous IDs that overlap between documents and payments."""
    indices = rng.sample(range(len(rows)), len(rows))
    return [{**row, id_column: 7 * index} for row, index in zip(rows, indices)]


def _with_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    return rows + rng.choices(rows, k=len(rows) // 4)
