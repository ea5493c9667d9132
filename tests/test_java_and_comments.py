import time

import pytest
from pyspark.sql import functions as F

from fimforge.operators.comments import strip_comments

CART = """package demo;
import java.util.List;
public class Cart extends Base {
  private int count = 0; // items
  public Cart(int n) { count = n; }
  @Test
  public void addsItem() {
    check(size());
  }
  public int getLatest() {
    return count;
  }
  void testBare() {
    run();
  }
}
"""


@pytest.mark.parametrize("grammar,text,expected,status", [
    ("java", 'int a = 1; // c\n/* b */\n\n\nString s = "// x";\n', 'int a = 1; \n\n\nString s = "// x";\n'.replace(
        "\n\n\n", "\n\n"), "ok"),
    ("rust", "let s = \"//\"; // c\n/* keep */\n", 'let s = "//"; \n/* keep */\n', "ok"),
    ("python", "x = '#' # c\n", "x = '#' \n", "ok"),
    ("ruby", 'puts "#{x}" # c\n', 'puts "#{x}" \n', "ok"),
    ("go", "s := `//` // c\n", "s := `//` \n", "ok"),
    ("javascript", "let s = 'abc\n", "let s = 'abc\n", "unlexed"),
    ("javascript", "s.replace(/\\/\\//g, x); // c\n", "s.replace(/\\/\\//g, x); \n", "ok"),
    ("typescript", "s.replace(/['\"/]/g, x); // c\nf(a / b, c / d) /* e */\n", "s.replace(/['\"/]/g, x); \nf(a / b, c / d) \n", "ok"),
    ("tsx", "const e = <p>It's // no <b/>{f(/* c */ 1)}</p>; // c\n", "const e = <p>It's // no <b/>{f( 1)}</p>; \n", "ok"),
    ("javascript", "x = `a${`b // ${c} '`}d`; // c\n", "x = `a${`b // ${c} '`}d`; \n", "ok"),
    ("javascript", "f(; // c", "f(; ", "ok"),
    ("javascript", "f() /* c", "f() /* c", "unlexed"),
])
def test_strip_comments(spark, grammar, text, expected, status):
    df = spark.createDataFrame([(1, text, grammar)], "file_id long, text string, g string")
    row = strip_comments(df, F.col("g"), F.col("g")).first()
    assert (row.stripped, row.status) == (expected, status)


GENERIC = """@Service("a") public final class B<T extends Comparable<T>> extends Base<T> implements I<T>, J {
  private static final Map<String, List<Integer>> m = new HashMap<String, List<Integer>>(), n;
  String[] X = {"a"};
  Runnable r = () -> { run(); };
  int k[] = new int[2];
  static { init(); }
  @Override(value = 1) int m(int a) { return a > max(); }
  public static <K, V extends K> Map<K, V> of(K k) throws E { if (a < b && c > d) this.<K>go(new Box<>(k)); return null; }
  enum Level { LOW(1), HIGH(2); int rank() { return 0; } }
}
"""


def test_comments_of_a_large_file_go_quickly(spark):
    text = "let total = price * count + tax; // sum\nconst it = left / right;\n" * 60_000
    files = spark.createDataFrame([(1, text)], "file_id long, text string")
    began = time.monotonic()
    row = strip_comments(files, F.lit("javascript"), F.lit("javascript")).first()
    assert time.monotonic() - began < 10
    assert (row.status, row.stripped) == ("ok", text.replace("// sum", ""))
