from jobsight.functions.statements import split_statements, strip_comments_and_strings


def test_semicolons_inside_strings_comments_and_names_do_not_split():
    script = (
        "select 'a;b' as x, \"c;d\" as y from `t;1`;\n"
        "-- a comment; still a comment\n"
        "select 1 /* block; comment */ as z;"
    )
    assert split_statements(script) == [
        "select 'a;b' as x, \"c;d\" as y from `t;1`",
        "-- a comment; still a comment\nselect 1 /* block; comment */ as z",
    ]


def test_trailing_semicolon_blank_and_comment_only_statements_are_dropped():
    assert split_statements("select 1;;  ;\n-- only a comment;\n;select 2;") == ["select 1", "select 2"]


def test_text_after_last_semicolon_is_a_statement():
    assert split_statements("set a=1;\r\nselect 2") == ["set a=1", "select 2"]


def test_doubled_quotes_stay_inside_the_string():
    assert split_statements("select 'it''s; fine';select 2") == ["select 'it''s; fine'", "select 2"]


def test_unterminated_quote_runs_to_the_end():
    assert split_statements("select 'open; still open") == ["select 'open; still open"]


def test_empty_and_missing_scripts_have_no_statements():
    assert split_statements(None) == []
    assert split_statements("  \n ; -- x\n") == []


def test_strip_removes_comments_and_strings_but_keeps_names():
    cleaned = strip_comments_and_strings("insert into `db`.t select 'from x' /* join y */ from s -- join z")
    assert "from x" not in cleaned and "join y" not in cleaned and "join z" not in cleaned
    assert "`db`.t" in cleaned and "from s" in cleaned
