"""Generate a small random ledger with every data quality issue the queries must handle.

All hashes, addresses and corrupted lines are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from cointrail.plans.targets import DONATION_ADDRESS, RANSOM_ADDRESS
from cointrail.sources.dumps import DUMP_FORMATS

SECONDS_PER_DAY = 86_400
START_EPOCH_S = 1_262_304_000
HOT_ADDRESS = "{busy}"
EDGE_CASE_ADDRESSES = [
    None,
    None,
    "",
    "{é}",
    "{～}",
    "{\U0001f600}",
    "{a,b}",
    RANSOM_ADDRESS.lower(),
]
CATEGORIES = ["exchange", "ransom", "personal", None]
AMOUNTS = ["0", "0.00000001", "0.5", "0.5", "1", "1.995", "2", "2", "7.25", "-0.37"]
EDGE_CASE_TIMES = [
    None,
    0,
    -5,
    START_EPOCH_S * 1000,
    START_EPOCH_S - 400 * SECONDS_PER_DAY,
]
EDGE_CASE_NUMBERS = [
    *("", " ", "x", "1.0", "1_2", "NaN", "Infinity", "\t1", "١", "2147483648", "1e9"),
    *(
        " 1 ",
        "+1",
        "01",
        "-1",
        "1e-05",
        ".5",
        "5.",
        "0.000000005",
        "253402300799",
        "7\r",
    ),
]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory. The dumps overlap the end of the stored history."""
    rng = random.Random(seed)
    addresses = [f"{{a{i}}}" for i in range(60)]
    transactions, outputs, inputs = _generate_clean_ledger(rng, addresses)
    dump_hashes = {row[0] for row in transactions[150:]}
    stored_hashes = {row[0] for row in transactions[:220] + transactions[260:]}
    tx_times = {row[0]: row[2] for row in transactions}
    tables = {}
    for name, rows in (("tx", transactions), ("vout", outputs), ("vin", inputs)):
        tables[f"ledger_{name}"] = _duplicate_and_drop_rows(
            rng, [r for r in rows if r[0] in stored_hashes]
        )
        dump_rows = _duplicate_and_drop_rows(
            rng, [row for row in rows if row[0] in dump_hashes]
        )
        tables[f"dump_{name}"] = _generate_dump_lines(
            rng, f"dump_{name}", dump_rows, tx_times
        )
    tables["ledger_tx"] = [
        _corrupt_transaction(rng, row) for row in tables["ledger_tx"]
    ]
    tables["address_tags"] = [
        (tag_id, rng.choice(addresses), rng.choice(CATEGORIES), None)
        for tag_id in range(59)
    ]
    tables["watchlist"] = [
        (DONATION_ADDRESS, "donation", "quill"),
        (RANSOM_ADDRESS, "ransom", "heron"),
        (RANSOM_ADDRESS, "ransom", "heron"),
        (RANSOM_ADDRESS, "ransom", None),
        (RANSOM_ADDRESS, "ransom", "unnamed"),
        (HOT_ADDRESS, None, None),
        ("{a1}", "ransom", "heron"),
        ("{never paid}", "ransom", "moth"),
    ]
    tables["usd_rates"] = [
        (
            _epoch_to_datetime(epoch_s + offset_s),
            rng.choice([None, 0, "13.3333", "250.5", "99999999.9999"]),
        )
        for epoch_s in rng.sample(sorted(tx_times.values())[20:], 60)
        for offset_s in rng.choices([-2 * SECONDS_PER_DAY, -0.5, -0.25, 0, 0, 0.5], k=3)
    ]
    return tables


def _generate_clean_ledger(
    rng: random.Random, addresses: list[str]
) -> tuple[list, list, list]:
    transactions, outputs, inputs, unspent = [], [], [], []
    watchlist_addresses = [DONATION_ADDRESS, RANSOM_ADDRESS, HOT_ADDRESS, HOT_ADDRESS]
    epoch_s = START_EPOCH_S

    def add_transaction(
        outpoints: list[tuple], payments: list[tuple], tx_hash: str | None = None
    ) -> str:
        nonlocal epoch_s
        epoch_s += rng.choice(
            [
                0,
                1,
                SECONDS_PER_DAY - 1,
                SECONDS_PER_DAY,
                30 * SECONDS_PER_DAY - epoch_s % SECONDS_PER_DAY,
            ]
        )
        tx_hash = tx_hash or f"{rng.getrandbits(32):08x}"
        transactions.append(
            (
                tx_hash,
                f"b{len(transactions) // 4}",
                epoch_s,
                len(outpoints),
                len(payments),
            )
        )
        inputs.extend((tx_hash, *outpoint) for outpoint in outpoints)
        outputs.extend(
            (tx_hash, Decimal(value), n, address)
            for n, (value, address) in enumerate(payments)
        )
        return tx_hash

    def generate_payment() -> tuple:
        value = rng.choice([*AMOUNTS, f"{rng.uniform(0, 9):.8f}"])
        new_addresses = [f"{{f{rng.getrandbits(24)}}}"]
        return value, rng.choice(
            rng.choice(
                [
                    watchlist_addresses,
                    addresses,
                    new_addresses,
                    new_addresses,
                    EDGE_CASE_ADDRESSES,
                ]
            )
        )

    def pick_outpoint() -> tuple:
        if unspent and rng.random() < 0.85:
            return unspent.pop(-rng.randint(1, min(len(unspent), 60)))
        return rng.choice(
            [(None, None), (None, 0), ("absent", 0), ("hub", None), ("hub", 0)]
        )

    add_transaction(
        [(None, None)], [("3", RANSOM_ADDRESS), ("99999999.99999999", "{rich}")], "hub"
    )
    for tx_index in range(290):
        is_large_tx = tx_index % 70 == 60
        in_count, out_count = (
            (25, 30) if is_large_tx else rng.choices([1, 1, 2, 2, 3, 5], k=2)
        )
        tx_hash = add_transaction(
            [pick_outpoint() for _ in range(in_count)],
            [generate_payment() for _ in range(out_count)],
        )
        unspent.extend((tx_hash, n) for n in range(out_count))
    change_outpoint = pick_outpoint()
    for step in range(40):
        change_outpoint = (
            add_transaction(
                [change_outpoint], [("0.25", f"{{peel{step}}}"), (str(90 - step), None)]
            ),
            1,
        )
    for step in range(4):
        add_transaction(
            [(f"loop{(step - 1) % 4}", 0)],
            [("5", "{a2}"), ("1", RANSOM_ADDRESS)],
            f"loop{step}",
        )
    add_transaction(
        [("selfish", 0), ("loop1", 1)],
        [("4", "{a3}"), ("0.5", DONATION_ADDRESS)],
        "selfish",
    )
    return transactions, outputs, inputs


def _duplicate_and_drop_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    copy_counts = rng.choices([0, 1, 2, 12], weights=[1, 85, 12, 2], k=len(rows))
    dirty_rows = [row for row, count in zip(rows, copy_counts) for _ in range(count)]
    rng.shuffle(dirty_rows)
    return dirty_rows


def _corrupt_transaction(rng: random.Random, transaction: tuple) -> tuple:
    replacements_by_field = [
        [transaction[0]],
        [None, "b0"],
        EDGE_CASE_TIMES,
        [None, 0, 9],
        [None, 0, 9],
    ]
    return tuple(
        rng.choice(replacements) if rng.random() < 0.07 else value
        for value, replacements in zip(transaction, replacements_by_field)
    )


def _generate_dump_lines(
    rng: random.Random, dump_name: str, rows: list[tuple], tx_times: dict
) -> list[tuple]:
    lines = []
    for line_id, row in enumerate(rows):
        fields = ["" if value is None else str(value) for value in row]
        if rng.random() < 0.15:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_NUMBERS)
        line = ",".join(fields)
        if rng.random() < 0.08:
            header = DUMP_FORMATS[dump_name].header
            line = rng.choice(
                ["", header, line[:12], f"{line},", f'"{line}"', f"\ufeff{line}"]
            )
        arrival_day = tx_times[row[0]] // SECONDS_PER_DAY + rng.choice(
            [-1, 1, 1, 1, 3, 4, 31, 200]
        )
        lines.append(
            (line_id * 3, _epoch_to_datetime(arrival_day * SECONDS_PER_DAY), line)
        )
    return lines


def _epoch_to_datetime(epoch_s: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(seconds=epoch_s)
