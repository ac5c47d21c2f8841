"""Tests for Java syntax features against manually verified counts."""

from tests.support import make_source_file
from vulnlake.plans.features.code import java_syntax_features

SERVICE_SOURCE = '''\ufeffpackage shop.orders;

import java.util.*;

/** if (commented) { out(); } */
@Service(name = "a(", tags = {"x"})
public final class Orders<T> extends Base implements Store {
    private final Map<String, List<T>> rows = new HashMap<>();
    private final Class<?> type = Orders.class;

    public Orders(Db db) { super(db); this.db = db; }

    @Override
    public <R> List<Map<String, R>> find(@Param("id") String id, int... more) throws SQLException {
        String text = "for (;;) { \\" // not code" + id + '}' + """
            while (true) { "quoted" }
            """;
        for (int i = 0; i < size() && limit > count(i); i++) {
            if (i > next(i)) continue; else if (ready()) break;
        }
        do { step(); } while (more());
        while (waiting) Thread.sleep(1);
        try (Statement s = db.createStatement()) {
            return convert(s.executeQuery(text));
        } catch (SQLException e) {
            throw new java.lang.IllegalStateException(e);
        }
    }

    int[] sizes() { return rows.values().stream().mapToInt(row -> length(row)).toArray(); }

    interface Store { void close(); }

    static class Empty { Runnable task = new Runnable() { public void run() { notify(); } }; }
}
'''
# Synthetic files, deliberately corrupted.
MALFORMED_SOURCES = (
    SERVICE_SOURCE[:-3],
    SERVICE_SOURCE + "}",
    SERVICE_SOURCE + "/* open",
    SERVICE_SOURCE.replace("(db); this", "(db]; this"),
    'class A { String s = "open; }',
    "void loose() { if (a) b(); }",
    "int main(void) { return 0; }",
    "class A { void f() { if if if ; for ; try ; int = = ; } }",
    "class A { this is not java at all }",
    "class A { if (a) b(); }",
    "class A { int a; System.out.println(a); }",
    "class A { run(1); }",
    *(
        f"class A {{ void f() {{ {statements} }} }}"
        for statements in (
            "a() b();",
            "a()",
            "int x = 1",
            "x = ;",
            "a(1,);",
            "x = 1 else y = 2;",
            'print "a";',
            "int;",
        )
    ),
    None,
)
MODERN_SYNTAX_SOURCE = """
sealed interface Shape permits Square { default int sides() { return 0; } }
non-sealed class Square implements Shape {
    static int[][] grid = { {1, 2}, {3}, };
    static { load(new int[] {1, -2}); }
    java.util.List<? super Integer> sizes; int a, b[];
    @Inject Square(@Named({"a", "b"}) String... names) throws Exception { this(1.); }
    <T> T pick(Object o) {
        outer: for (;;) { if (o instanceof String s && o.getClass() == String.class) break outer; }
        int n = switch (a) { case 1, 2 -> b[0]--; default -> { yield (int) o; } };
        switch (n) { case 1: default: }
        Runnable r = () -> { }; var record = int[]::new;
        synchronized (this) { n <<= 2; } return (T) Square.<T>make(n > 0 ? 'x' : .5f);
    }
}
"""


def get_syntax_counts(lake, sources):
    lake.put(
        "source_files",
        [
            make_source_file(file_id, "Source.java", source)
            for file_id, source in enumerate(sources)
        ],
    )
    rows = sorted(lake.rows(java_syntax_features), key=lambda row: row["file_id"])
    id_columns = ("file_id", "repo", "file_path")
    return [
        {name: value for name, value in row.items() if name not in id_columns}
        for row in rows
    ]


def test_counts_syntax_outside_comments_and_literals(lake):
    assert get_syntax_counts(lake, [SERVICE_SOURCE]) == [
        {
            "parsed": True,
            "method_declarations": 4,
            "class_declarations": 2,
            "if_statements": 2,
            "for_loops": 1,
            "while_loops": 1,
            "try_blocks": 1,
            "method_calls": 16,
            "risky_calls": 2,
            "concatenations": 3,
        }
    ]


def test_malformed_files_have_zero_counts(lake):
    assert not any(
        value
        for counts in get_syntax_counts(lake, MALFORMED_SOURCES)
        for value in counts.values()
    )


def test_parses_files_without_class_declarations(lake):
    sources = ["", "package a;", "enum Kind { A, B }", "record Point(int x) {}"]
    sources += ["@interface Mark { int size() default 1; }"]
    actual = [
        (counts["parsed"], counts["method_declarations"])
        for counts in get_syntax_counts(lake, sources)
    ]
    assert actual == [(True, 0)] * 4 + [(True, 1)]


def test_parses_uncommon_syntax(lake):
    assert [
        counts["parsed"] for counts in get_syntax_counts(lake, [MODERN_SYNTAX_SOURCE])
    ] == [True]


def test_enum_constants_are_not_counted_as_method_calls(lake):
    sources = [
        "enum K { A(1), B(2); K(int x) {} }",
        "enum K { @Old(1) eval(size()), B(2) { void f() { run(); } }, C; K(int x) { eval(x); } }",
    ]
    actual = [
        (counts["parsed"], counts["method_calls"], counts["risky_calls"])
        for counts in get_syntax_counts(lake, sources)
    ]
    assert actual == [(True, 0, 0), (True, 3, 1)]
