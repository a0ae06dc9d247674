"""Records written anew in the form of the staged texts."""

import json

import pytest

from settlekit.functions.serialize import written_anew
from settlekit.plans import jobs
from settlekit.sources.raw import read_raw
from tests.helpers import data_dir


# Made-up records, each with the text it has to become.
@pytest.mark.parametrize("text,want", [
    ('{ "b":[1,2 , {"c":null}],"a" :true }', '{"b": [1, 2, {"c": null}], "a": true}'),
    ('{"a":1,"b":2,"a":3}', '{"a": 3, "b": 2}'),
    ('{"\\u0061": 1, "b": 2, "a": null}', '{"a": null, "b": 2}'),
    ('[1.0, 1.50, 1e3, 1E16, 0.00001, 155.00, 0.1]', '[1.0, 1.5, 1000.0, 1e+16, 1e-05, 155.0, 0.1]'),
    ("9" * 5000, "9" * 5000),
    ('"Ёж \\" \\\\ \\/ \u007f \U0001F600 \\n"', '"\\u0401\\u0436 \\" \\\\ / \\u007f \\ud83d\\ude00 \\n"'),
    ("\n 5 \t", "5"),
    *((t, t) for t in ("", " ", "{'a': 1}", '{"a": 1} {}', '{"a": 1', "NaN", "[Infinity]", "1e999", '{"a":1,}', "[" * 100_000)),
])
def test_text(text, want):
    import sys
    sys.set_int_max_str_digits(0)
    assert written_anew(text) == want and written_anew(want) == want


def test_courier_records_stay_as_they_are_staged(spark):
    folder = data_dir("sf0.01")
    texts = {r.fetch_id: r.text for r in jobs.json_serialize(spark, folder).collect()}
    assert texts == {r.fetch_id: r.payload for r in read_raw(spark, folder, "courier_feed").collect()}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_restaging_adds_the_missing_texts_once(spark, sample):
    folder = data_dir(sample)
    staged = read_raw(spark, folder, "delivery_staging").collect()
    known, new = {r.workflow_value for r in staged}, {}
    for r in read_raw(spark, folder, "delivery_staging_raw").orderBy("id").collect():
        if r.workflow_value is not None:
            try:
                text = json.dumps(json.loads(r.workflow_value))
            except ValueError:
                text = r.workflow_value
            if text not in known:
                new.setdefault(text, (r.from_date, r.to_date))
    got = jobs.restage_raw_deliveries(spark, folder).collect()
    top = max(r.id for r in staged)
    assert sorted(map(str, staged)) == sorted(str(r) for r in got if r.id <= top)
    added = [r for r in got if r.id > top]
    assert {r.workflow_value: (r.from_date, r.to_date) for r in added} == new and new
    assert len({r.id for r in added}) == len(added) == len(new)
