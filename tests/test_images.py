"""Reading, resizing and categorising photos. The small pictures are made up for the tests."""

import struct
import zlib

import numpy as np
import pytest

from seqlytics.plans.images import categories, photos
from seqlytics.sources.png import decode_png
from tests.support import data_dir, write_tables, read_csv_output, rows


def chunk(content: bytes) -> bytes:
    return (
        struct.pack(">I", len(content) - 4)
        + content
        + struct.pack(">I", zlib.crc32(content))
    )


def png(pixels: np.ndarray, palette: np.ndarray | None = None) -> bytes:
    """Encode a PNG that cycles through the five scanline filters and splits its data across two IDAT chunks."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels, [(1, 0), (1, 0), (0, 0)])
    scanlines = bytearray()
    for y in range(height):
        scanlines.append(y % 5)
        for x, channel in np.ndindex(width, channels):
            (upper_left, above), (left, current) = padded[y : y + 2, x : x + 2, channel]
            paeth = min(
                left,
                above,
                upper_left,
                key=lambda value: abs(left + above - upper_left - value),
            )
            scanlines.append(
                (current - [0, left, above, (left + above) // 2, paeth][y % 5]) % 256
            )
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    data = zlib.compress(scanlines)
    plte_chunks = (
        [] if palette is None else [b"PLTE" + palette.astype(np.uint8).tobytes()]
    )
    header = b"IHDR" + struct.pack(">IIBB3x", width, height, 8, colour_type)
    chunks = [header, *plte_chunks, b"IDAT" + data[:5], b"IDAT" + data[5:], b"IEND"]
    return b"\x89PNG\r\n\x1a\n" + b"".join(map(chunk, chunks))


@pytest.mark.parametrize("shape", [(1, 1, 4), (11, 7, 3), (6, 9, 2), (600, 2, 1)])
def test_decode_png_supports_all_filters_and_colour_types(shape):
    pixels, palette = (
        np.random.default_rng(0).integers(0, 256, size) for size in (shape, (256, 3))
    )
    np.testing.assert_array_equal(
        decode_png(png(pixels)), pixels[..., [0, 1, 2] if shape[2] > 2 else [0, 0, 0]]
    )
    np.testing.assert_array_equal(
        decode_png(png(pixels[..., :1], palette)), palette[pixels[..., 0]]
    )


def test_decode_png_returns_none_for_truncated_or_corrupt_files():
    valid = png(np.arange(12).reshape(2, 2, 3))
    corrupted = [
        valid[:offset] + bytes([valid[offset] ^ 1]) + valid[offset + 1 :]
        for offset in range(len(valid))
    ]
    bad_palette_index = png(np.full((1, 1, 1), 2), np.zeros((2, 3)))
    for content in [
        None,
        bad_palette_index,
        *corrupted,
        *(valid[:end] for end in range(len(valid))),
    ]:
        assert decode_png(content) is None


def test_photos_are_resized_by_area_averaging_and_labelled_by_directory(
    spark, tmp_path
):
    rng = np.random.default_rng(11)
    shapes = {
        "07/1-tea pot+%.png": (3, 5, 3),
        "12/2-same.png": (4, 4, 1),
        "new/3-same.png": (1, 1, 4),
    }
    originals = {name: rng.integers(0, 256, shape) for name, shape in shapes.items()}
    contents = {name: png(pixels) for name, pixels in originals.items()} | {
        "12/4.txt": b"no picture",
        "12/5.png": b"",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    result = sorted(
        photos.product_image_tensors(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", side=2
        ).collect()
    )
    expected_metadata = [
        (1, 7, True),
        (2, 12, True),
        (3, None, True),
        (4, 12, False),
        (5, 12, False),
    ]
    assert [photo[:3] for photo in result] == expected_metadata
    stored = rows(
        spark.read.parquet(f"{tmp_path}/out/photos_2x2"), "photo_id", "part", "pixels"
    )
    assert [part for _, part, _ in stored] == [
        "labelled",
        "labelled",
        "unlabelled",
        "unreadable",
        "unreadable",
    ]
    for photo, (_, _, pixels), original in zip(result, stored, originals.values()):
        upsampled = original[..., :3].repeat(2, axis=0).repeat(2, axis=1)[..., ::-1]
        means = (
            np.broadcast_to(
                upsampled.reshape(2, photo.height, 2, photo.width, -1).mean(
                    axis=(1, 3)
                ),
                (2, 2, 3),
            )
            / 255
        )
        np.testing.assert_allclose(pixels, means.ravel())
        np.testing.assert_allclose(
            photo[5:], [means.mean(axis=1), means.mean(axis=0), means[[0, 1], [0, 1]]]
        )


def test_category_model_learns_from_pixels(spark, tmp_path):
    scored = categories.product_category_model(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    validation = scored[scored["split"] == "validation"]
    accuracy = read_csv_output(tmp_path / "accuracy.csv").set_index("split")["accuracy"]
    assert (validation["predicted"] == validation["category"]).mean() == pytest.approx(
        accuracy["validation"]
    )
    assert accuracy["validation"] > 0.75 and scored["probability"].between(0, 1).all()
    assert (
        validation["category"].value_counts() - 0.2 * scored["category"].value_counts()
    ).abs().max() < 1
    assert (
        len(read_csv_output(tmp_path / "predicted_categories.csv"))
        == scored["category"].isna().sum()
    )


@pytest.mark.parametrize(
    ("category", "verdict"), [(None, (None, None)), (-3, (-3, 1.0))]
)
def test_category_model_handles_fewer_than_two_categories(
    spark, tmp_path, category, verdict
):
    blank_png = png(np.zeros((1, 1, 3), int))
    records = [
        {"photo_id": 1, "category": category, "content": blank_png},
        {"photo_id": 2, "content": blank_png},
    ]
    records.append({"photo_id": 3})
    scored_df = categories.product_category_model(
        spark, write_tables(spark, tmp_path, product_photos=records), side=4
    )
    assert rows(scored_df, "predicted", "probability") == [verdict] * 2
