"""Access the session's Hadoop-backed storage from Python tasks.

Paths are resolved by Hadoop, so its schemes, mount tables and default file system apply. The store's Hadoop settings
are then passed to the Arrow file system for the same protocol. Other schemes fall back to the Hadoop client.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

from strataline.sources.storage import get_hadoop_conf, resolve_hadoop_path

LOCAL_FILE_SYSTEM = "LocalFileSystem"

# Maps Arrow S3 options to the corresponding S3A config keys.
S3A_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}

ConfigGetter = Callable[[str], str | None]


def _build_s3_options(bucket: str, get_config: ConfigGetter) -> dict[str, object]:
    """Build Arrow S3 options from the S3A config, with per-bucket settings taking precedence.

    If no access keys are set, Arrow looks for credentials in the same places as Hadoop.
    """

    def get_bucket_config(name: str) -> str:
        return (
            get_config(f"fs.s3a.bucket.{bucket}.{name}")
            or get_config(f"fs.s3a.{name}")
            or ""
        )

    options = {
        option: get_bucket_config(name) or None for option, name in S3A_SETTINGS.items()
    }
    provider = get_bucket_config("aws.credentials.provider").partition(",")[0]
    assumes_role = "AssumedRole" in provider
    is_anonymous = "Anonymous" in provider
    if assumes_role or is_anonymous:
        options |= dict.fromkeys(["access_key", "secret_key", "session_token"])
    is_path_style = get_bucket_config("path.style.access").lower() == "true"
    return options | {
        "role_arn": options["role_arn"] if assumes_role else None,
        "anonymous": is_anonymous,
        "scheme": (
            "http"
            if get_bucket_config("connection.ssl.enabled").lower() == "false"
            else "https"
        ),
        "force_virtual_addressing": bool(options["endpoint_override"])
        and not is_path_style,
    }


@dataclass(frozen=True)
class FolderSpec:
    """Connection details for a folder: the Arrow file system class (`kind`), its `options` and the root path (`top`)."""

    kind: str
    top: str
    options: dict[str, object] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> FolderSpec:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        return cls.at(
            spark,
            file_system.resolvePath(file_system.makeQualified(hadoop_path)).toString(),
        )

    @classmethod
    def at(cls, spark: SparkSession, qualified_path: str) -> FolderSpec:
        """Build a spec from a fully qualified Hadoop path without accessing storage."""
        scheme, authority, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*?)/*", qualified_path
        ).groups("")
        conf = get_hadoop_conf(spark)
        if scheme == "file":
            return cls(LOCAL_FILE_SYSTEM, f"{path}/")
        if scheme in ("s3", "s3a", "s3n"):
            return cls(
                "S3FileSystem",
                f"{authority}{path}/",
                _build_s3_options(authority, conf.get),
            )
        if scheme == "gs":
            return cls(
                "GcsFileSystem",
                f"{authority}{path}/",
                {"project_id": conf.get("fs.gs.project.id")},
            )
        if scheme in ("abfs", "abfss", "wasb", "wasbs"):
            container, _, host = authority.partition("@")
            account = {
                "account_name": host.split(".")[0],
                "account_key": conf.get(f"fs.azure.account.key.{host}"),
            }
            return cls("AzureFileSystem", f"{container}{path}/", account)
        client_options = {
            "host": f"{scheme}://{authority}",
            "extra_conf": dict(conf.getValByRegex(r"^d?fs\.")),
        }
        return cls("HadoopFileSystem", f"{path}/", {**client_options, "port": 0})

    def connect(self) -> fs.FileSystem:
        return getattr(fs, self.kind)(
            **{name: value for name, value in self.options.items() if value is not None}
        )
