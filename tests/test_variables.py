import pytest

from jobsight.functions.variables import ExpansionDepth, UndefinedVariable, expand, expansion_result


def test_undefined_variable_raises_with_its_name():
    with pytest.raises(UndefinedVariable) as err:
        expand("select ${nope}", {})
    assert str(err.value) == "undefined: nope"


def test_nested_variables_expand_and_cycles_hit_the_depth_limit():
    assert expand("${a}", {"a": "${b}", "b": "z"}) == "z"
    with pytest.raises(ExpansionDepth):
        expand("${a}", {"a": "${a}"})


def test_variables_and_settings_are_separate_namespaces():
    text = "${hivevar:c} ${c} ${hiveconf:c}"
    assert expand(text, {"c": "1"}, {"c": "2"}) == "1 1 2"


def test_environment_and_system_references_are_never_defined():
    assert expansion_result("${env:HOME}", {}, {}) == (None, "undefined: HOME")
    assert expansion_result("${system:user.name}", {"user.name": "x"}, {}) == (None, "undefined: user.name")


def test_first_undefined_name_in_text_order_is_reported():
    assert expansion_result("${b} ${a}", {}, {}) == (None, "undefined: b")


def test_values_are_substituted_as_plain_text():
    assert expand("where dt = '${dt}'", {"dt": "2026-03-01' or '1'='1"}) == "where dt = '2026-03-01' or '1'='1'"
