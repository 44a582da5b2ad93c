import datetime as dt
from hypothesis import strategies as st
from shelfline.operators import circulation
from shelfline.sources.tables import read_table

from .conftest import scale_dir

ROWS = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 60), st.integers(-5, 5)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def test_issue_answers_do_not_depend_on_partitioning(spark):
    folder = scale_dir("odd")
    tables = [read_table(spark, folder, n) for n in ("desk_requests", "books", "members", "staff", "loans")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        answers = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            result = circulation.issue_books(*tables)
            answers.append(sorted(map(tuple, result.answers.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert answers[0] == answers[1]
