"""Category labels mended before a load, and what that brings to the warehouse."""

import os
import unicodedata

from duelens.operators.repair import repair_effects, repair_labels
from duelens.schemas import BORROWERS_RAW
from duelens.sources.tables import Deliveries
from duelens.warehouse import Warehouse
from tests import golden


def _as(row, **values):
    return tuple(values.get(f.name, v) for f, v in zip(BORROWERS_RAW.fields, row, strict=True))


# made up for the tests: values as written, and the label they mean (or the same value where none is certain)
VALUES = [
    ("gender", " мужчина", "Мужчина"), ("gender", "M", "Мужчина"), ("gender", "f\t", "Женщина"), ("gender", "Ж", "Ж"),
    ("gender", "М", "М"),  # a Cyrillic letter is no code
    ("gender", "Муж чина", "Муж чина"), ("gender", None, None), ("gender", "", ""),
    ("education", "ДВА   ВЫСШИХ", "Два высших"), ("education", "m", "m"),
    ("job_type", unicodedata.normalize("NFD", "Самозанятый"), "Самозанятый"), ("job_type", "ип", "ИП"),
    ("job_type", unicodedata.normalize("NFD", "РАБОТАЕТ  ПО НАЙМУ"), "Работает по найму"),
    ("family_status", "не  в браке\n", "Не в браке"), ("family_status", "Невбраке", "Невбраке"),
]


def test_only_certain_labels_are_mended(spark):
    rows = [_as(golden.CLIENTS[0], client_id=k, **{column: value}) for k, (column, value, _) in enumerate(VALUES)]
    mended = {r.client_id: r for r in repair_labels(spark.createDataFrame(rows, BORROWERS_RAW)).collect()}
    assert [mended[k][column] for k, (column, _, _) in enumerate(VALUES)] == [label for _, _, label in VALUES]


def test_mended_records_bring_their_loans(spark, scratch):
    d = golden.deliveries(spark, with_changes=True)
    first, second, third, _ = golden.CLIENTS
    again = _as(second, file_name="part_2/clients_2.json")
    rows = [
        _as(first, gender="мужчина"),  # accepted a batch late as delivered
        _as(second, gender="F"), again,
        _as(third, job_type=" ип", income=None),  # mended, yet refused for its income
        *golden.CHANGES_CLIENTS,
    ]
    d = Deliveries(spark.createDataFrame(rows, BORROWERS_RAW), d.credits, d.repayments)
    before = Warehouse(spark, os.path.join(scratch, "before"))
    after = Warehouse(spark, os.path.join(scratch, "after"), mend_labels=True)
    before.load_all(d)
    after.load_all(d)
    got = sorted(tuple(r) for r in repair_effects(after.repairs(), before.core_tables(), after.core_tables()).collect())
    # batch 2 delivers one loan of the first borrower again, with two payments, one of them on that loan
    assert got == [(1, 1, 2, 1, 1, 2, 1, 6), (2, 1, 2, 1, 0, 2, 0, 4), (3, 1, None, None, 0, 0, 0, 0)]
    changes = {(r.file_name, r.client_id, r.column_name, r.old_value, r.new_value) for r in after.repairs().collect()}
    assert changes == {
        ("part_1/clients_1.json", 1, "gender", "мужчина", "Мужчина"),
        ("part_1/clients_1.json", 2, "gender", "F", "Женщина"),
        ("part_1/clients_1.json", 3, "job_type", " ип", "ИП"),
    }
    assert before.repairs().count() == 0
    assert {(r.client_id, r.reason) for r in after.quarantine().filter("table_name = 'borrowers'").collect()} == {(3, "not_null")}
