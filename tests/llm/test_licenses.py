"""Close licence notices and folders with an unknown licence.  The files are made up
for the test."""

import pytest

from tidemark.llm.licenses import BSD, scan_licenses

HEADER = """# This {program} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {kind}General Public License
# as published by the Free Software Foundation; either version {version}
# of the License, or (at your option) any later version.
"""
NOTICES = {
    "GPL-2.0-or-later": HEADER.format(program="program", kind="", version="2"),
    "LGPL-2.1-or-later": HEADER.format(program="library", kind="Lesser ", version="2.1"),
    "AGPL-3.0-or-later": HEADER.format(program="program", kind="Affero ", version="3"),
    "GPL-3.0-or-later": HEADER.format(program="program", kind="", version="3"),
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "BSD-2-Clause": BSD,
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
}


@pytest.fixture(scope="module")
def found(spark):
    files = [(f"a/{name}.txt", f"Some words before.\n\n{text}\n\nimport os") for name, text in NOTICES.items()]
    files += [("LICENSE", NOTICES["MIT"]), ("x.py", "import os"), ("vendor/LICENSE", "All rights reserved. Ask the owner."),
              ("vendor/x.py", "import os"), ("other/NOTICE", "Thanks to all."), ("other/x.py", None)]
    rows = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    return {r.path: (r.license, r.license_from) for r in rows}


@pytest.mark.parametrize("name", NOTICES)
def test_version_and_name_decide_between_close_notices(found, name):
    assert found[f"a/{name}.txt"] == (name, "file")


def test_unknown_licence_file_ends_the_inheritance(found):
    assert found["x.py"] == found["other/x.py"] == ("MIT", "")
    assert found["vendor/x.py"] == found["vendor/LICENSE"] == (None, "vendor")
