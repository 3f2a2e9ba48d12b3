"""Java UDFs shipped as source and compiled at runtime, so that the package needs no build step."""

from __future__ import annotations

import io
import zipfile
from functools import cache

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

from pulsemill.runtime import files
from pulsemill.runtime.workspace import new_work_folder

_OBJECT = "Ljava/lang/Object;"
_NEEDED_CLASSES = ("org.codehaus.janino.SimpleCompiler", "javassist.ClassPool")


@cache
def register_java_source(
    spark: SparkSession, class_name: str, source: str, return_type: str
) -> str:
    """Register a Java class as a UDF, once per session, and return the UDF's name.

    The source is compiled by Janino, which is bundled with Spark. Executors, including those added later,
    fetch the JAR from the shared folder.
    """
    for dependency in _NEEDED_CLASSES:
        if not isinstance(
            getattr(getattr(spark, "_jvm", None), dependency, None), JavaClass
        ):
            raise RuntimeError(
                f"compiling {class_name} needs a classic Spark session with {dependency} on its class path"
            )
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source)
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for compiled_name, bytecode in compiler.getBytecodes().items():
            content = (
                _add_generic_signature(spark, bytecode)
                if compiled_name == class_name
                else bytecode
            )
            archive.writestr(compiled_name.replace(".", "/") + ".class", content)

    udf_name = class_name.replace(".", "_")
    jar_path = new_work_folder(spark, udf_name) + ".jar"
    files.write_bytes(spark, jar_path, jar_buffer.getvalue())
    spark.sql(f'ADD JAR "{jar_path}"')
    spark.udf.registerJavaFunction(udf_name, class_name, return_type)
    return udf_name


def _add_generic_signature(spark: SparkSession, bytecode: bytes) -> bytes:
    """Add type arguments to a class's ``UDFn`` interface. Spark infers the arity from them, but Janino omits them."""
    udf_class = spark._jvm.javassist.ClassPool(True).makeClass(
        spark._jvm.java.io.ByteArrayInputStream(bytecode)
    )
    interface = udf_class.getClassFile().getInterfaces()[0].replace(".", "/")
    type_args = _OBJECT * (int(interface.rpartition("UDF")[2]) + 1)
    udf_class.setGenericSignature(f"{_OBJECT}L{interface}<{type_args}>;")
    return udf_class.toBytecode()
