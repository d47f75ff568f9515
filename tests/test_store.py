"""The versioned table store, and jobs that start from missing or empty tables."""

from ragloom.functions.html import extract_article
from ragloom.operators.traces import retrieved_documents
from ragloom.sources.store import VersionedTable, new_dir


def test_an_empty_version_is_kept(spark):
    table = VersionedTable(spark, new_dir(spark, "table"))
    assert not table.exists() and table.is_empty()
    rows = spark.range(3)
    assert table.create_if_missing(rows.limit(0))
    assert table.exists() and table.is_empty() and table.read().columns == ["id"]
    assert table.write_version(rows) == 1 and table.read().count() == 3
    assert table.write_version(rows.limit(0)) == 2
    assert table.read().count() == 0 and table.read(1).count() == 3
    assert not table.create_if_missing(rows)


def test_article_keeps_custom_elements():
    page = '<div class="theme-doc-markdown markdown"><style-guide>a</style-guide><style>x</div></style></div><p>after'
    assert extract_article(page) == page.removesuffix("<p>after")


def test_every_retrieved_element_gives_a_row(spark):
    outputs = '{"results": [{"content": "a", "url": "u"}, "plain", {"content": "b"}]}'  # made up
    spans = spark.createDataFrame([("t", "s", "RETRIEVER", '{"query": "q"}', outputs)], "trace_id string, span_id string, span_type string, inputs string, outputs string")
    rows = retrieved_documents(spans).orderBy("rank").select("rank", "content", "url").collect()
    assert [tuple(r) for r in rows] == [(1, "a", "u"), (2, None, None), (3, "b", None)]
