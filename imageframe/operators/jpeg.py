"""JPEG bytes held in a column, decoded inside the JVM.

The Python tasks decode PNG, BMP and GIF.  JPEG bytes pass through a small
Java function first, which decodes them with the Java runtime's own reader
and returns the same pixels as PNG.  It runs on the column, so the bytes are
read once and go through no file.

The function lies in ``imageframe/jvm``, as source and as a jar.  To build
the jar anew, run in that folder (``$SPARK_HOME/jars`` holds Spark's jars)::

    javac --release 17 -cp "$SPARK_HOME/jars/*" -d build JpegToPng.java
    jar --create --file images.jar -C build .
"""

from __future__ import annotations

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

FUNCTION = "imageframe_jpeg_to_png"
JAR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "jvm", "images.jar")


def register(spark: SparkSession) -> None:
    """Make the Java function known to this session and its jar to the executors."""
    if spark.catalog.functionExists(FUNCTION):
        return
    spark.sql(f"ADD JAR '{JAR}'")
    spark.udf.registerJavaFunction(FUNCTION, "imageframe.JpegToPng", BinaryType())


def is_jpeg(content: Column) -> Column:
    return F.hex(F.substring(content, 1, 3)) == "FFD8FF"


def readable_image(spark: SparkSession, content: str = "content") -> Column:
    """The bytes in ``content``, with each complete JPEG turned into PNG.

    A JPEG that is damaged or cut short becomes null.  Other bytes stay as
    they are.
    """
    register(spark)
    data = F.col(content)
    return F.when(is_jpeg(data), F.call_function(FUNCTION, data)).otherwise(data)
