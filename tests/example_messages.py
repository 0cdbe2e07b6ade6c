"""Reference ``Example`` codec built on the protobuf package, used to validate the library's own codec."""

import pytest

descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
message_factory = pytest.importorskip("google.protobuf.message_factory")
text_format = pytest.importorskip("google.protobuf.text_format")
DecodeError = pytest.importorskip("google.protobuf.message").DecodeError

# The public TFRecord Example schema. Its map field is declared as repeated entries, matching the wire format.
DESCRIPTOR = """
name: "example.proto" syntax: "proto3"
message_type { name: "BytesList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Int64List" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature"
  oneof_decl { name: "kind" }
  field { name: "bytes_list" number: 1 type: TYPE_MESSAGE type_name: ".BytesList" oneof_index: 0 }
  field { name: "float_list" number: 2 type: TYPE_MESSAGE type_name: ".FloatList" oneof_index: 0 }
  field { name: "int64_list" number: 3 type: TYPE_MESSAGE type_name: ".Int64List" oneof_index: 0 }
}
message_type {
  name: "Entry"
  field { name: "key" number: 1 type: TYPE_STRING }
  field { name: "value" number: 2 type: TYPE_MESSAGE type_name: ".Feature" }
}
message_type {
  name: "Features"
  field { name: "feature" number: 1 label: LABEL_REPEATED type: TYPE_MESSAGE type_name: ".Entry" }
}
message_type { name: "Example" field { name: "features" number: 1 type: TYPE_MESSAGE type_name: ".Features" } }
"""
Example = message_factory.GetMessages(
    [text_format.Parse(DESCRIPTOR, descriptor_pb2.FileDescriptorProto())]
)["Example"]

STRING_FIELDS = ("uid", "biz_date", "train_test")
INTEGER_FIELDS = ("label", "label2", "label_wgt", "label2_wgt")
ARRAY_FIELDS = ("f", "f_nan", "f_qcut")
LIST_FIELD_BY_TYPE = {bytes: "bytes_list", float: "float_list", int: "int64_list"}


def encode(**features):
    """Serialize an ``Example`` with one feature per keyword argument, each a list of bytes, floats or integers."""
    example = Example()
    for name, values in features.items():
        getattr(
            example.features.feature.add(key=name).value,
            LIST_FIELD_BY_TYPE[type(values[0])],
        ).value.extend(values)
    return example.SerializeToString()


def decode(message):
    """Parse an ``Example`` into a dict, with None for missing or mistyped fields. Return None if it is malformed."""
    try:
        entries = {
            entry.key: entry.value
            for entry in Example.FromString(message).features.feature
        }
    except DecodeError:
        return None
    row = dict.fromkeys((*STRING_FIELDS, *INTEGER_FIELDS, *ARRAY_FIELDS))
    for name, value in entries.items():
        if name in ARRAY_FIELDS:
            row[name] = list(value.float_list.value) or None
        elif name in INTEGER_FIELDS and len(value.int64_list.value) == 1:
            row[name] = value.int64_list.value[0]
        elif name in STRING_FIELDS and len(value.bytes_list.value) == 1:
            text = value.bytes_list.value[0].decode(errors="ignore")
            row[name] = text if text.encode() == value.bytes_list.value[0] else None
    return row
