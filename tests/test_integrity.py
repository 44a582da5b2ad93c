import pytest

from shelfline.operators import integrity


def test_email_rule_cases(spark):
    # Made-up addresses for the test.
    rows = spark.createDataFrame(
        [(1, "ann@example.org"), (2, "ann@localhost"), (3, "ann.example.org"), (4, "a@b.c"), (5, None),
         (6, " ann@example.org"), (7, "ann@example.org\n"), (8, "añn@example.org")],
        "seq long, email string",
    )
    loose = {r.seq: r.accepted for r in integrity.validate_member_email(rows).collect()}
    strict = {r.seq: r.accepted for r in integrity.validate_member_email(rows, strict=True).collect()}
    assert loose == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False}
    assert strict == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False}
