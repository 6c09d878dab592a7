import math
import re
from collections import Counter

from swipelake.domain import CODED_FIELDS
from swipelake.quality import codes, deliveries, queries, rules
from swipelake.quality.merchant_names import resolve_merchant_names
from swipelake.sources.dataset import read_table
from swipelake.sources.schema import FieldSpec, specs_from_table
from tests import brute_force
from tests.builders import make_df, load, make_raw_df, make_txn
from tests.comparison import assert_same_rows, collect_rows


def get_violated_rules(spec: dict, raw_value: str | None) -> set[str]:
    if raw_value is None:
        return {"null"}
    is_decimal = spec["datatype"] == "DECIMAL"
    is_number = is_decimal and brute_force.amount(raw_value) is not None
    checks = {
        "too_long": spec["max_length"] is not None
        and len(raw_value) > spec["max_length"],
        "unreadable": (is_decimal and not is_number)
        or (spec["date_format"] and not brute_force.time(raw_value)),
        "excess_scale": is_number and re.search(r"\.[0-9]{3}", raw_value),
    }
    return {rule for rule, is_violated in checks.items() if is_violated}


def reasons(specs: list[dict], row: dict) -> str:
    violations = (
        f"{spec['field_name']}:{rule}"
        for spec in specs
        for rule in get_violated_rules(spec, row[spec["field_name"]])
        & {"too_long", "unreadable"}
    )
    return ",".join(sorted(violations))


def test_schema_rule_metrics(spark, any_data):
    rows, expected = load(any_data, "card_txns"), []
    for spec in load(any_data, "field_specs"):
        name = spec["field_name"]
        counts = Counter(
            rule for row in rows for rule in get_violated_rules(spec, row[name])
        )
        expected.append(
            (name, len(rows), *(counts[rule] for rule in ("null", *rules.RULES)))
        )
    assert_same_rows(queries.schema_rule_metrics(spark, any_data), expected)


def test_validate_and_quarantine(spark, any_data):
    specs = load(any_data, "field_specs")
    checked_rows = [
        (*row.values(), reasons(specs, row)) for row in load(any_data, "card_txns")
    ]
    expected = [row for row in checked_rows if row[-1]]
    assert_same_rows(queries.validate_and_quarantine(spark, any_data), expected)


def test_valid_rows_are_cast_to_declared_types(spark, awkward_data, root):
    specs = load(awkward_data, "field_specs")
    valid_rows = [
        row for row in load(awkward_data, "card_txns") if not reasons(specs, row)
    ]
    field_specs = specs_from_table(read_table(spark, awkward_data, "field_specs"))
    result = rules.validate(
        read_table(spark, awkward_data, "card_txns"), field_specs, root
    )
    assert_same_rows(
        result.valid.read(), [brute_force.typed(row).values() for row in valid_rows]
    )


def test_rules_are_derived_from_field_specs(spark):
    specs = [
        FieldSpec("city", max_length=1),
        FieldSpec("txn_amount", "DECIMAL", precision=3, scale=1),
        FieldSpec("txn_datetime", date_format="dd/MM/yyyy"),
        FieldSpec("currency", "DECIMAL", scale=2),
        FieldSpec("not_delivered", max_length=1),
    ]
    rows = [
        make_txn(city="😀", txn_amount="99.95"),
        make_txn(city="XY", txn_datetime="18/08/2025"),
    ]
    assert collect_rows(rules.rule_metrics(make_raw_df(spark, rows), specs)) == [
        ("city", 2, 0, 1, 0, 0),
        ("txn_amount", 2, 0, 0, 1, 1),
        ("txn_datetime", 2, 0, 0, 1, 0),
        ("currency", 2, 0, 0, 0, 0),
    ]


def test_job_metrics_are_upserted_by_job_id(spark, root):
    first_batch = [make_txn(job_id="kept"), make_txn(city=None)]
    deliveries.store_job_metrics(make_raw_df(spark, first_batch), root)
    second_batch = [make_txn()] * 9 + [make_txn(txn_amount="x")]
    table = deliveries.store_job_metrics(make_raw_df(spark, second_batch), root)
    expected = [("kept", 1, 0, 0, 0, 1, 0, True), ("j1", 10, 0, 1, 0, 9, 8, True)]
    assert_same_rows(table.read(), expected)


def test_merchant_names_resolve_to_closest_reference_name(spark):
    reference_names = ["ACME Foods", "Acme Foods", "Acme Goods", "Long " * 500]
    expected = {
        "Acme Foods": ("Acme Foods", 0),
        " acme foods #12 / Mall": ("ACME Foods", 0),
        "Acme Hoods": ("ACME Foods", 1),
        "Amce Goods / Airport": ("Acme Goods", 2),
        "Acme Foodstuff": (None, None),
        "Long " * 499 + "Lung": ("Long " * 500, 1),
        "Long " * 499 + "Tail": (None, None),
    }
    raw_df = make_raw_df(
        spark, [make_txn(merch_name=name) for name in [*expected, None]] * 2
    )
    resolved_df = resolve_merchant_names(
        raw_df, make_df(spark, zip(reference_names * 2), "name string")
    )
    assert_same_rows(
        resolved_df, [(name, 2, *match) for name, match in expected.items()]
    )


def test_merchant_name_resolution(spark, any_data):
    def normalize(name: str) -> str:
        return re.split(" #| / ", name)[0].lower().strip(" ")

    lines = (
        row["line_text"].strip(" \t\r\n") for row in load(any_data, "merchant_lines")
    )
    reference = {name: normalize(name) for name in lines if name}
    name_counts = Counter(row["merch_name"] for row in load(any_data, "card_txns"))
    expected = []
    for name in name_counts.keys() - {None}:
        normalized = normalize(name)
        candidates = [
            (0, ref != name, ref) for ref in reference if reference[ref] == normalized
        ] or [
            (brute_force.edit_distance(normalized, reference[ref]), True, ref)
            for ref in reference
            if abs(len(reference[ref]) - len(normalized)) <= 2
        ]
        distance, _, best_match = min(candidates, default=(3, True, None))
        expected.append(
            (
                name,
                name_counts[name],
                *((best_match, distance) if distance <= 2 else (None, None)),
            )
        )
    assert_same_rows(queries.merchant_name_resolution(spark, any_data), expected)


def test_stratified_audit_sample(spark, any_data):
    rows = load(any_data, "card_txns")
    sizes = Counter((row["card_company"], row["txn_status"]) for row in rows)
    sample = queries.stratified_audit_sample(spark, any_data).collect()

    assert_same_rows(
        [
            (row.card_company, row.txn_status, row.sample_no, row.stratum_rows)
            for row in sample
        ],
        [
            (*key, n + 1, size)
            for key, size in sizes.items()
            for n in range(math.ceil(size / 100))
        ],
    )
    assert Counter(row[2:] for row in sample) <= Counter(
        tuple(row.values()) for row in rows
    )


def test_coded_value_repairs(spark, any_data):
    def resolve_code(value: str, valid_codes: tuple[str, ...]) -> str | None:
        normalized = value.strip(" \t\r\n").lower()
        distances = {
            code: brute_force.edit_distance(normalized, code.lower())
            for code in valid_codes
        }
        candidates = [code for code in valid_codes if distances[code] == 0] or [
            code for code in valid_codes if distances[code] <= min(len(code) // 4, 2)
        ]
        return candidates[0] if len(candidates) == 1 else None

    invalid_counts = Counter(
        (name, row[name])
        for row in load(any_data, "card_txns")
        for name, valid_codes in CODED_FIELDS.items()
        if row[name] not in (None, *valid_codes)
    )
    expected = [
        (name, value, count, resolve_code(value, CODED_FIELDS[name]))
        for (name, value), count in invalid_counts.items()
    ]
    assert_same_rows(queries.coded_value_repairs(spark, any_data), expected)


def test_only_unambiguous_codes_are_repaired(spark):
    # The misspellings are synthetic. "Jule" is one edit from both June and July.
    unrepairable = {"currency": "IDR", "bill_cyc": "Jule", "txn_type": None}
    dirty_txn = make_txn(
        txn_status=" approved", merch_cat="Gorcery ", pay_meth="upi", **unrepairable
    )
    typo_txn = make_txn(merch_cat="Elecronics")
    repaired_df = codes.with_repaired_codes(make_raw_df(spark, [dirty_txn, typo_txn]))
    expected = [
        make_txn(merch_cat="Gorcery ", **unrepairable),
        make_txn(merch_cat="Electronics"),
    ]
    assert_same_rows(repaired_df, [row.values() for row in expected])
