import pytest
from tests.helpers import assert_same


def test_topic_regex_words():
    import re
    from tessera.operators.messages import topic_regex

    def match(p, k):
        return re.search(topic_regex(p).replace(r"\z", r"\Z"), "." + k) is not None
    assert match("kern.*", "kern.critical") and not match("kern.*", "kern.a.b")
    assert match("app.#.debug", "app.debug") and match("app.#.debug", "app.db.debug")
    assert not match("app.#.debug", "app.debugx") and match("#", "x.y.z")
    assert match("*.critical", "app.critical") and not match("*.critical", "a.b.critical")
