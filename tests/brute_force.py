"""Brute-force reference implementations that share no code with the library."""

import math
import re
import struct
from collections import Counter

import numpy as np


def number(value):
    if isinstance(value, str):
        value = value.strip(" \t\n\v\f\r")
        value = (
            value
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
            else None
        )
    return float(value) if value is not None and math.isfinite(float(value)) else None


def split_scores_by_class(scores, labels):
    """Return the finite scores of the positive (bad) rows and of the negative (good) rows."""
    valid_pairs = [
        (score, label)
        for score, label in zip(map(number, scores), labels)
        if score is not None
    ]
    return [
        np.array([score for score, label in valid_pairs if label == class_label])
        for class_label in (1, 0)
    ]


def pairwise_concordance(scores, labels):
    """Compare every positive-negative pair: 1 if the positive scores higher, 0.5 for a tie, otherwise 0."""
    positives, negatives = split_scores_by_class(scores, labels)
    return (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2


def plain_auc(scores, labels):
    return pairwise_concordance(scores, labels).mean()


def auc_ks(scores, labels):
    positives, negatives = split_scores_by_class(scores, labels)
    if not len(positives) or not len(negatives):
        return None, None
    auc = plain_auc(scores, labels)
    return max(auc, 1 - auc), max(
        abs(np.mean(positives >= cutoff) - np.mean(negatives >= cutoff))
        for cutoff in {*positives, *negatives}
    )


def tokens(text):
    return re.findall(r"\w\w+", (text or "").lower())


def tfidf(texts, train_texts):
    """Return L2-normalized TF-IDF weights by term for each text, with IDF fitted on ``train_texts``."""
    doc_freqs = Counter(term for text in train_texts for term in set(tokens(text)))
    idf = {
        term: math.log((1 + len(train_texts)) / (1 + count)) + 1
        for term, count in doc_freqs.items()
    }
    vectors = [
        {
            term: n * idf[term]
            for term, n in Counter(tokens(text)).items()
            if term in idf
        }
        for text in texts
    ]
    return [
        {term: weight / math.hypot(*vector.values()) for term, weight in vector.items()}
        for vector in vectors
    ]


def network(weights, inputs):
    """Run a reference forward pass and return both probabilities and the attention matrices for each example."""
    w = {name: np.asarray(tensor, float) for name, tensor in weights.items()}

    def relu(v):
        return np.maximum(v, 0)

    def linear(name, v):
        return v @ w[f"{name}_w"] + w[f"{name}_b"]

    def batch_norm(name, v):
        scale, shift, mean, variance = w[f"{name}_bn"]
        return (v - mean) / np.sqrt(variance + 0.001) * scale + shift

    def hidden(name, v):
        return batch_norm(name, relu(linear(name, v)))

    f, f_nan, f_qcut = np.hsplit(np.asarray(inputs, float), 3)
    gated_f = w["gate_f"] * f
    gated_nan = w["gate_nan"] * f_nan
    gated_qcut = w["gate_qcut"] * f_qcut
    x = batch_norm("wide", np.hstack([gated_f + gated_nan, gated_nan + gated_qcut]))
    embedded = x[:, :, None] * w["embed"]
    attention = []
    heads = []
    for head in sorted(name[1:] for name in w if re.fullmatch(r"q\d", name)):
        scores = (embedded @ w[f"q{head}"]) @ (embedded @ w[f"k{head}"]).transpose(
            0, 2, 1
        )
        exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        attention.append(exp_scores / exp_scores.sum(axis=2, keepdims=True))
        heads.append(attention[-1] @ embedded @ w[f"v{head}"])
    crossed = relu(np.concatenate(heads, axis=2) + embedded @ w["res"]).reshape(
        len(x), -1
    )
    shared = np.hstack(
        [
            x,
            relu(linear("proj", crossed)),
            relu(linear("deep3", hidden("deep2", hidden("deep1", x)))),
        ]
    )
    logits = np.hstack(
        [
            linear(f"{t}c", hidden(f"{t}b", hidden(f"{t}a", shared)))
            for t in ("t1", "t2")
        ]
    )
    return (1 + np.tanh(logits / 2)) / 2, np.stack(attention, axis=1)


def log_loss(probabilities, labels, weights):
    """Return the mean weighted cross-entropy for each label."""
    clipped = np.clip(probabilities, 1e-7, 1 - 1e-7)
    return np.mean(
        -weights * np.log(np.where(labels == 1, clipped, 1 - clipped)), axis=0
    )


def masked_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(message):
    length = struct.pack("<Q", len(message))
    return length + masked_crc(length) + message + masked_crc(message)


def read_frames(content):
    """Return a TFRecord file's messages (None on checksum mismatch) and its end-of-file status."""
    messages = []
    while len(content) >= 12:
        if masked_crc(content[:8]) != content[8:12]:
            return messages, "bad_length"
        end = 12 + int.from_bytes(content[:8], "little")
        if end + 4 > len(content):
            break
        messages.append(
            content[12:end]
            if masked_crc(content[12:end]) == content[end : end + 4]
            else None
        )
        content = content[end + 4 :]
    return messages, "cut" if content else "complete"
