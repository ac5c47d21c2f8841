"""Test chunkers and rule scans on edge-case files against line-by-line reference implementations and SQL."""

import random

import pytest
from pyspark.sql.functions import col
from tests.support import LakeHarness, assert_same_rows, day_timestamp, make_source_file
from vulnlake.cli import discover_jobs
from vulnlake.functions.arrays import prefix_sums
from vulnlake.operators import chunking
from vulnlake.plans.chunking import files
from vulnlake.plans.corpus.mining import java_dataset_build, repository_mining

SEQUENTIAL_CHUNKERS = (
    "function_chunks",
    "marker_segments",
    "java_brace_blocks",
    "python_blocks",
)
# Synthetic source lines; the credentials are fake.
LINES = (
    "",
    "",
    " ",
    "\t",
    "\f",
    "}",
    "}",
    "{",
    "  } }",
    "x = 1",
    "y",
    "    pass",
    "# note",
    "// note",
    "/* a",
    " * b */",
    "def run(a):",
    "def  spread(a,",
    "  b):",
    "    def inner(self): return 1",
    "class Box:",
    "  class Inner {",
    "class",
    "public class Shop {",
    "private int size() { return 1; }",
    "static {",
    "function go() {",
    "@app.route('/')",
    "const f = (x) => x",
    "get '/home' do",
    "app.post('/x', h)",
    "import os",
    "package a.b;",
    "#include <stdio.h>",
    "int main(void) { return 0; }",
    "void copy(char *to, char *from) {",
    "static int same(int a) { return a; /* twice */ }",
    "void same_again(int a) { return a + a + a + a + a + a + a; }",
    "STRUCT node",
    "  strcpy(to, from);",
    "  free(p); FREE(p);",
    "  p->next = q;",
    "  if (p != NULL)",
    "  printf(fmt % n);",
    "  b = malloc(n * 4); gets(b);",
    "os.system('ls ' + name)",
    "PASSWORD = 'made-up-value'",
    "# Example",
    "q = 'select a ' + b",
    "SELECT",
    "+ tail",
    "open('../' + p)",
    "md5(sha1(x))",
    "@Configuration",
    "@Entity",
    'model.addAttribute("a", b);',
    'return "home-page";',
    "\N{GRINNING FACE} é",
    "a\u2028b",
    "\u00a0",
    "eval\u0085(",
    "\ufeffdef first():",
)
FILE_EXTENSIONS = (".py", ".js", ".java", ".c", ".h", ".go", ".md", ".PY", "")


def make_edge_case_files():
    rng, rows = random.Random(11), []
    for file_id in range(450):
        line_pool = rng.sample(LINES, rng.choice([2, 5, 12, len(LINES)]))
        line_ending = rng.choice(["\n", "\n", "\r\n", "\r"])
        text = line_ending.join(
            rng.choices(line_pool, k=rng.choice([0, 1, 5, 6, 30, 31, 75, 160]))
        )
        path = (
            rng.choice(["src/", "src/", "src/", "venv/", ".github/"])
            + f"f{file_id % 90}"
            + rng.choice(FILE_EXTENSIONS)
        )
        row = make_source_file(
            file_id,
            path,
            text,
            repo=f"shop/r{file_id % 7}",
            committed_at=day_timestamp(rng.randrange(2)),
        )
        if file_id % 11 == 0:
            row.update(
                content=None,
                raw_bytes=b"\xff" + text.encode().replace(b"a", b"a\xe9") + b"\r\xc3\n",
            )
        rows.append({**row, "content": None} if file_id % 37 == 0 else row)
    return rows


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory, supplied):
    lake = LakeHarness(
        spark, tmp_path_factory.mktemp("data"), tmp_path_factory.mktemp("output")
    )
    lake.put("source_files", make_edge_case_files())
    for table in ("scan_rules", "cwe_catalog"):
        lake.put(table, supplied.table(table))
    return lake


def filter_files_for_chunker(chunker, all_files):
    extensions = {
        "function_chunks": (".py", ".js", ".java", ".php", ".rb", ".go"),
        "java_brace_blocks": ".java",
        "python_blocks": ".py",
    }
    excluded_dirs = (
        ("venv", "node_modules", "__pycache__") if chunker == "function_chunks" else ()
    )
    return [
        file
        for file in all_files
        if file["file_path"].endswith(extensions.get(chunker, ""))
        and not any(name in file["file_path"] for name in excluded_dirs)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "source_tree_load",
        "line_windows",
        "c_chunks",
        "c_chunk_snippets",
        "declaration_segments",
        "c_weakness_rules",
        "window_noise_filter",
        "balanced_rule_cascade",
        "context_rule_cascade",
        "ci_rule_scan",
        "ci_quality_gate",
        "custom_rule_scan",
        "stream_commit_scan",
    ],
)
def test_job_matches_reference_sql_on_edge_case_files(awkward, name):
    expected = awkward.specified_rows(name)
    assert expected
    assert_same_rows(awkward.rows(discover_jobs()[name]), expected)


def test_line_windows_requires_positive_step():
    with pytest.raises(ValueError, match="at least one line"):
        chunking.line_windows(10, 0)


def test_prefix_sums(spark):
    counts_df = spark.createDataFrame(
        [([],), ([0],), ([2, 0, 0, 3, 1],)], "counts array<int>"
    )
    assert [
        row[0] for row in counts_df.select(prefix_sums(col("counts"))).collect()
    ] == [[], [0], [2, 2, 2, 5, 6]]


def test_mining_chunks_by_language_and_labels_each_chunk(lake):
    vulnerable_code = "def load(request):\n    data = pickle.loads(request.body)\n    os.system(data)\n"
    safe_code = (
        "def add(first_number, second_number):\n    return first_number + second_number"
    )
    sanitized_code = "box.innerHTML = sanitize(text); // a guard clears the rule"
    lake.put(
        "source_files",
        [
            make_source_file(
                1,
                "app/io.py",
                vulnerable_code + safe_code + "\ndef f():\n    pass",
                repo_language="python",
            ),
            make_source_file(
                2, "app/Tests/io.py", vulnerable_code, repo_language="python"
            ),
            make_source_file(3, "app/io.py", vulnerable_code, repo_language="java"),
            make_source_file(4, "app/io.py", vulnerable_code),
            make_source_file(5, "app/gone.py", None, repo_language="python"),
            make_source_file(
                6, "web/page.js", sanitized_code, repo_language="javascript"
            ),
        ],
    )
    actual = {
        (row["file_id"], row["line_start"], row["label"]): row["cwes"]
        for row in lake.rows(repository_mining)
    }
    cwes = ["CWE-502", "CWE-78"]
    assert actual == {
        (1, 1, "CWE-502"): cwes,
        (1, 1, "CWE-78"): cwes,
        (1, 4, "SAFE"): [],
        (6, 1, "SAFE"): [],
    }
    assert lake.report("repository_mining", "totals") == [{"vulnerable": 2, "safe": 2}]
    assert [
        file["file_id"] for file in lake.report("repository_mining", "unreadable")
    ] == [5]


def test_java_dataset_labels_windows_by_first_file_rule_and_balances_with_safe_windows(
    lake,
):
    filler = "int total = first + second;\n" * 70
    lake.put(
        "source_files",
        [
            make_source_file(
                9,
                "A.java",
                filler + "in.readObject(); db.createStatement().executeQuery(sql);",
            ),
            make_source_file(
                8,
                "B.java",
                "new File(root + request.getParameter(name)); page.innerHTML = text;",
            ),
            make_source_file(3, "D.java", filler),
            make_source_file(2, "C.java", filler),
            make_source_file(1, "Short.java", "class Short {}"),
        ],
    )
    actual = sorted(
        (row["file_id"], row["line_start"], row["label"])
        for row in lake.rows(java_dataset_build)
    )
    first_safe_windows = [(2, 1, "SAFE"), (2, 41, "SAFE"), (3, 1, "SAFE")]
    assert actual == [
        *first_safe_windows,
        (8, 1, "CWE-22"),
        (9, 1, "CWE-89"),
        (9, 41, "CWE-89"),
    ]
    assert (
        "uses_readobject"
        in lake.latest("java_dataset_build").read_table("windows").columns
    )
