import json
import re

import yaml

from tessera.plans import id_files
from tests.helpers import assert_same

UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


def test_id_files(spark, sf001):
    assert_same(id_files.id_file_first_row(spark, sf001), id_files.ID_FILE_FIRST_ROW_SQL, sf001)
    lines = {(r.file_name, r.line_no): r.line for r in id_files.id_lines(spark, sf001).collect()}
    got = {(r.file_name, r.line_no) for r in id_files.id_file_check(spark, sf001).collect()}
    assert got == {k for k, line in lines.items() if not UUID.fullmatch(line)}
