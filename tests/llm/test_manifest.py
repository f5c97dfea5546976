"""The dataset manifest against a plain hash tree. All texts are made up for the tests."""

import collections
import hashlib

from heatline.llm import manifest

SCHEMA = "doc_id bigint, source string, text string, found string, row int, tree string"  # two columns whose names the operator uses itself


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(leaves):
    """The root, and for every leaf what stands left and right of it, level by level."""
    nodes, where, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for proof, at in zip(proofs, where, strict=True):
            run = at - at % 3
            proof.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 3])))
        nodes = [sha(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        where = [at // 3 for at in where]
    return nodes[0], proofs


def expected(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        groups[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
        trees[s] = tree([leaf(*r[:3]) for r in groups[s]])
    root, upper = tree([trees[s][0] for s in names])
    for s, above in zip(names, upper, strict=True):
        for r, proof in zip(groups[s], trees[s][1], strict=True):
            path, node = proof + above, leaf(*r[:2], r[3])
            for left, right in path:
                node = sha(left, node, right)
            yield r[0], leaf(*r[:3]), trees[s][0], root, sha(*(x for pair in path for x in pair)), node, node == root


def test_audit_equals_a_plain_tree(spark):
    rows = [(i, "web", f"text {i}", f"text {i}" if i % 7 else "changed", 1, "") for i in range(800)]
    rows += [(i, "bücher", None if i % 2 else "a\nb", None if i % 2 else "ab", 1, "") for i in range(900, 1145)]
    rows += [(5000, None, "", "", 1, ""), (5001, "", "x" * 200_000, "x" * 200_000, 1, ""), (5002, "one", "é", "é", 1, None)]
    rows += [(None, "odd", "same", "same", None, "t")] * 3 + [(7, "odd", "same", "same", None, "t")] * 2
    found = manifest.audit(spark.createDataFrame(rows, SCHEMA).repartition(7), "found", ["doc_id", "source", "text"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(expected(rows))


def test_one_row_and_none(spark):
    one = manifest.audit(spark.createDataFrame([(1, "s", "t", "t", 1, "")], SCHEMA), "found", ["doc_id", "text"]).first()
    assert one.root == one.subroot == one.leaf == leaf(1, "t") and one.verified and one.proof_sha256 == sha()
    assert manifest.audit(spark.createDataFrame([], SCHEMA), "found", ["text"]).count() == 0
