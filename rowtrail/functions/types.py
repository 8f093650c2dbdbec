"""Lossless type widening for schema evolution."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Decimal precision required to represent each integral type.
_INTEGRAL_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38
_LOSSLESS_WIDENINGS = {
    DoubleType(): {FloatType(), ByteType(), ShortType(), IntegerType()},
    TimestampNTZType(): {DateType()},
}


def widen_schema(stored: StructType, incoming: StructType) -> StructType:
    """Widen each column in ``stored`` to also fit the column of the same name in ``incoming``.

    Raises ``TypeError`` if no common type can represent both without rounding or reinterpreting values.
    """
    new_types = {field.name.lower(): field.dataType for field in incoming}
    types = [
        _widen_type(
            field.name,
            field.dataType,
            new_types.get(field.name.lower(), field.dataType),
        )
        for field in stored
    ]
    return StructType(
        [
            StructField(old.name, new, metadata=old.metadata)
            for old, new in zip(stored, types)
        ]
    )


def _widen_type(name: str, left: DataType, right: DataType) -> DataType:
    match left, right:
        case StructType(), StructType():
            existing_names = {field.lower() for field in left.names}
            added_fields = [
                field
                for field in right.toNullable()
                if field.name.lower() not in existing_names
            ]
            return StructType([*widen_schema(left, right), *added_fields])
        case ArrayType(), ArrayType():
            return ArrayType(_widen_type(name, left.elementType, right.elementType))
        case MapType(), MapType():
            return MapType(
                _widen_type(name, left.keyType, right.keyType),
                _widen_type(name, left.valueType, right.valueType),
            )

    for narrow, wide in ((left, right), (right, left)):
        if narrow in (wide, NullType(), *_LOSSLESS_WIDENINGS.get(wide, ())):
            return wide
    if left in _INTEGRAL_PRECISION and right in _INTEGRAL_PRECISION:
        return max(left, right, key=_INTEGRAL_PRECISION.get)
    decimals = [
        (
            DecimalType(_INTEGRAL_PRECISION[dtype])
            if dtype in _INTEGRAL_PRECISION
            else dtype
        )
        for dtype in (left, right)
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimals):
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        if precision <= _MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    raise TypeError(
        f"{name} is stored as {left.simpleString()} and cannot be widened to hold {right.simpleString()}"
    )
