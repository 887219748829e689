"""Job that exports anonymized copies of the crawler's JSON files for sharing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from undertone.operators.anonymizing import anonymize_files, describe_anonymized_files
from undertone.sources.filesystem import Folder
from undertone.sources.landing import read_document_files, write_document_files

KINDS = ("videos", "comments")


def export_anonymous_files(
    files_by_kind: Mapping[str, DataFrame], export_dir: str, salt: str = ""
) -> DataFrame:
    """Anonymize the readable files, write them to one subfolder per kind, and return an export summary.

    ``export_dir`` must be new or empty so that no unrelated files are shared with the export.
    """
    spark = next(iter(files_by_kind.values())).sparkSession
    export_folder = Folder(spark, export_dir)
    if export_folder.names_in():
        raise FileExistsError(export_dir)
    for kind, files in files_by_kind.items():
        write_document_files(anonymize_files(files, salt), export_folder.path_of(kind))
    return describe_anonymized_files(
        read_document_files(
            spark, [export_folder.path_of(kind) for kind in files_by_kind]
        )
    )
