"""A graph store of full RDF statements, merged from third-party files."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from serialis.functions.checksums import rows_checksum
from serialis.operators import graph
from serialis.operators.keyed import skew_join
from serialis.sources import ntriples
from serialis.sources.ntriples import STATEMENT, STATEMENT_SCHEMA
from serialis.sources.workspace import materialize, releasing_steps, using_settings
from serialis.stores.store import Commit, Store
from serialis.stores.uploads import UploadReport

NAME_PREDICATE = f"{ntriples.NAMESPACES['schema:']}name"

# Prefix of blank node labels assigned on import. They are globally unique and need no rescoping.
_BLANK_NODE_PREFIX = "_:serialis-"
_SCOPED_NODE_PATTERN = rf"\A{_BLANK_NODE_PREFIX}[0-9a-f]{{32}}\z"
# Compressed files expand about 10x, and each task's distinct statements should fit in memory.
_SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def _scope_blank_node_label(label: Column) -> Column:
    scoped_label = F.concat(
        F.lit(_BLANK_NODE_PREFIX),
        F.left(F.sha2(F.concat("scope", label), 256), F.lit(32)),
    )
    return F.when(label.rlike(_SCOPED_NODE_PATTERN), label).otherwise(scoped_label)


def _scope_blank_nodes(statements_df: DataFrame) -> DataFrame:
    subject = F.col("subject")
    value = F.col("object_value")
    return statements_df.withColumns(
        {
            "subject": F.when(
                subject.startswith("_:"), _scope_blank_node_label(subject)
            ).otherwise(subject),
            "object_value": F.when(
                F.col("term_kind") == "blank", _scope_blank_node_label(value)
            ).otherwise(value),
        }
    )


class RdfStore(Store):
    """Stores distinct statements, preserving each term's kind, datatype and language.

    Blank node labels are file-scoped, so each node is relabeled with a hash of its label and the
    file's checksum. Nodes from different files stay distinct, and reimporting a file under any name
    adds no statements. Exports use these unique labels, which imports leave unchanged.
    """

    TABLES = {
        "statements": STATEMENT_SCHEMA,
        "files": "file_name string, checksum string, lines bigint, reason string",
    }
    COMPRESSION = "zstd"

    def import_files(self, path: str, *, one_document: bool = False) -> UploadReport:
        """Import the N-Triples files at a path, quarantining any file with a malformed line.

        With ``one_document``, the files are treated as parts of one dump and share blank nodes.
        Files are read twice, to validate and then to load, and must not change during the import.
        """
        with using_settings(
            self.spark, _SMALL_PARTITIONS_CONF
        ), releasing_steps(), self.commit() as commit:
            lines_df = ntriples.read_lines(self.spark, path)
            is_malformed = ntriples.is_malformed()
            error_message = F.concat(
                F.lit(ntriples.MALFORMED), F.left("line", F.lit(200))
            )
            files_df = materialize(
                lines_df.groupBy("file_name").agg(
                    rows_checksum("line").alias("checksum"),
                    F.count("*").alias("lines"),
                    F.min(F.when(is_malformed, F.make_valid_utf8(error_message))).alias(
                        "reason"
                    ),
                )
            )
            scope = F.col("checksum")
            if one_document:
                scope = F.lit(files_df.agg(rows_checksum("checksum")).first()[0])
            valid_files_df = files_df.where(F.isnull("reason")).select(
                "file_name", scope.alias("scope")
            )
            statements_df = skew_join(
                ntriples.parse_lines(lines_df), valid_files_df, ["file_name"]
            )
            self._add(_scope_blank_nodes(statements_df), commit)
            return self._enter_in_ledger(files_df, commit)

    def _add(self, statements_df: DataFrame, commit: Commit) -> None:
        incoming_df = statements_df.select(*STATEMENT).distinct()
        existing_df = commit.read("statements")
        join_conditions = [
            incoming_df[name].eqNullSafe(existing_df[name]) for name in STATEMENT
        ]
        commit.append(
            "statements", incoming_df.join(existing_df, join_conditions, "left_anti")
        )

    def _enter_in_ledger(self, files_df: DataFrame, commit: Commit) -> UploadReport:
        observation = Observation()
        new_files_df = files_df.join(
            commit.read("files"), ["file_name", "checksum"], "left_anti"
        )
        commit.append(
            "files", new_files_df.observe(observation, *UploadReport.tallies())
        )
        return UploadReport(**observation.get)

    def export_files(self, output_path: str, compression: str | None = None) -> None:
        """Sync the graph to a folder of N-Triples files that together form one document.

        Every line contains full IRIs, so a ``compression`` such as ``gzip`` greatly reduces size.
        """
        ntriples.write_statements(self.statements(), output_path, compression)

    def statements(self) -> DataFrame:
        """Return all statements. IRIs are fully expanded, and blank nodes start with ``_:``."""
        return self.read("statements")

    def quarantine(self) -> DataFrame:
        """Return the rejected files, each with a sample malformed line."""
        return (
            self.read("files")
            .where(F.isnotnull("reason"))
            .select("file_name", "reason")
        )

    def descriptions(self) -> DataFrame:
        """Return the statements with IRI subjects, resolving each blank node object to its name.

        A node with several names resolves to the minimum, and a node without one resolves to null.
        ``node_links`` is the number of statements that reference the node.
        """
        statements_df = self.statements()
        has_blank_object = F.col("term_kind") == "blank"
        has_blank_subject = F.col("subject").startswith("_:")
        links_df = statements_df.where(has_blank_object).selectExpr(
            "object_value AS node", "1 AS links"
        )
        names_df = statements_df.where(
            has_blank_subject & (F.col("predicate") == NAME_PREDICATE)
        )
        nodes_df = (
            links_df.unionByName(
                names_df.selectExpr("subject AS node", "object_value AS name"), True
            )
            .groupBy("node")
            .agg(
                F.min("name").alias("object_value"), F.sum("links").alias("node_links")
            )
        )
        iri_statements_df = statements_df.where(~has_blank_subject)
        node_refs_df = iri_statements_df.where(has_blank_object).withColumnRenamed(
            "object_value", "node"
        )
        resolved_df = skew_join(node_refs_df, nodes_df, ["node"]).drop("node")
        return iri_statements_df.where(~has_blank_object).unionByName(
            resolved_df, allowMissingColumns=True
        )

    def listing(self) -> DataFrame:
        """Return the journals in the graph as a journal source for a catalog."""
        triples_df = ntriples.as_journal_triples(self.descriptions())
        return graph.to_listing(triples_df.fillna({"object_value": ""}))
