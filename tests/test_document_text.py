"""Document and cell text for the index and wide-column sinks."""

from decimal import Decimal

import pytest

from tidemark.plans import orders


def java_double_text(x):
    """Shortest round-trip digits; plain with a fractional digit in [1e-3, 1e7), else d.dddE±n."""
    if x is None:
        return "null"
    if x == 0:
        return "0.0" if str(x)[0] != "-" else "-0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        if "e" in text or "E" in text:
            text = format(Decimal(text), "f")
        return text if "." in text else text + ".0"
    sign, digits, exp = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    e = exp + len(ds) - 1
    mant = ds[0] + "." + (ds[1:] or "0")
    return ("-" if sign else "") + f"{mant}E{e}"


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_index_documents_and_cells(spark, request, tables):
    small_dir = request.getfixturevalue(tables)
    parsed = {r.msg_id: r for r in orders.parse_orders(spark, small_dir).collect()}
    docs = orders.orders_to_search_index(spark, small_dir).collect()
    want = sorted((str(o.province_code), str(o.city_code), o.user_id if o.user_id is not None else "null",
                   java_double_text(o.money)) for o in parsed.values())
    assert sorted(tuple(d) for d in docs) == want
    cells = {(c.row_key, c.qualifier): c.value for c in orders.orders_to_wide_column(spark, small_dir).collect()}
    newest = {}
    for o in sorted(parsed.values(), key=lambda o: o.msg_id):
        if o.user_id is not None:
            newest[(o.user_id, str(o.province_code))] = java_double_text(o.money)
    assert cells == newest


def test_java_double_text_examples():
    assert [java_double_text(v) for v in (81.44, 5.0, 1e9, 1e7, 9999999.99, 0.001, 0.0009, -92.19)] == \
        ["81.44", "5.0", "1.0E9", "1.0E7", "9999999.99", "0.001", "9.0E-4", "-92.19"]
