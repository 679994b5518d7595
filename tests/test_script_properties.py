"""Script extraction agrees with a plain-Python version on generated template lines.

Every file here is made up from tag fragments.
"""

import random
import re

from edgetally.operators import scripts as sc
from edgetally.schemas import SOURCE_FILE_SCHEMA

# White space trimmed around a line: tab, LF, VT, FF, CR, space, the Unicode
# space separators, line and paragraph separators, and the byte order mark.
EDGE = "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
TAG = re.compile(r"""<script\s+[^>]*src=["'][^"']*/([^"']+\.js)["']""", re.IGNORECASE)


def python_refs(content: str):
    out = []
    for number, raw in enumerate(content.split("\n"), start=1):
        line = raw.strip(EDGE)
        match = TAG.search(line)
        if match:
            escaped = (line.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
                       .replace('"', "&quot;").replace("'", "&#039;"))
            out.append((number, escaped, match.group(1)))
    return out


def generated_files(n: int, seed: int = 11):
    rnd = random.Random(seed)
    hosts = ["//{{CDN_URL}}", "{{CDN_HOST}}", "<% $cdn_url %>", "${cdnHost}", "https://example.org", ""]
    names = ["app.js", "a.min.js", "B.JS", "x.json", "m.mjs", "app.js?v=1", "deep/path/z.js", "we|rd&.js"]
    tags = [
        lambda: f'<script src="{rnd.choice(hosts)}/{rnd.choice(names)}"></script>',
        lambda: f"<SCRIPT type='module' src='{rnd.choice(hosts)}/{rnd.choice(names)}'></SCRIPT>",
        lambda: f'<!--<script src="/{rnd.choice(names)}">-->',
        lambda: f'<script src="{rnd.choice(names)}">',
        lambda: f'<script\tdefer  data-src="/{rnd.choice(names)}">',
        lambda: f'<script src="/a.js"></script><script src="/{rnd.choice(names)}">',
        lambda: '<script src="/split',
        lambda: 'over.js">',
        lambda: "<link href='//{{CDN_URL}}/s.css'>",
        lambda: "plain text & <b>bold</b>",
    ]
    pads = ["", " ", "\t", "\xa0", "\u3000", "\ufeff", "\r", "  \u2028"]
    files = []
    for i in range(n):
        lines = [rnd.choice(pads) + rnd.choice(tags)() + rnd.choice(pads) for _ in range(rnd.randint(1, 8))]
        files.append((f"repo{i % 3}", f"views/f{i}.html", rnd.choice(["\n", "\r\n"]).join(lines)))
    return files


def test_references_match_the_rules_on_generated_files(spark):
    files = generated_files(400)
    refs = sc.script_references(spark.createDataFrame(files, SOURCE_FILE_SCHEMA)).collect()
    got = sorted((r.repository, r.filepath, r.linenumber, r.line, r.name) for r in refs)
    expected = sorted((repo, path, *ref) for repo, path, content in files for ref in python_refs(content))
    assert got == expected
    assert len(expected) > 200
