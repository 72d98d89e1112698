from jobsight.functions.properties import property_entries


def test_separators_comments_and_blank_lines():
    body = "# comment\n! also comment\n\na=1\nb = 2\nc: 3\nd 4\n  e=  spaced value  \n"
    assert property_entries(body) == [("a", "1"), ("b", "2"), ("c", "3"), ("d", "4"), ("e", "spaced value  ")]


def test_crlf_and_continuations():
    body = "query=select 1 \\\r\n    from t\r\nx=y\\\\\r\nz=1"
    assert property_entries(body) == [("query", "select 1 from t"), ("x", "y\\"), ("z", "1")]


def test_comment_line_ending_in_backslash_does_not_continue():
    assert property_entries("# note \\\na=1") == [("a", "1")]


def test_repeated_keys_are_all_listed_in_order():
    assert property_entries("k=1\nk=2") == [("k", "1"), ("k", "2")]


def test_escapes_are_decoded():
    assert property_entries("a\\=b=c\\td\\u0041") == [("a=b", "c\tdA")]


def test_empty_value_and_missing_body():
    assert property_entries("query=\n") == [("query", "")]
    assert property_entries(None) == []
