"""CSV exports with quotes, line breaks, nulls and empty texts (made-up products)."""

import pytest

from cartwise.plans.profiles import table_profile
from cartwise.sources.csv_exports import read_csv_table


def test_text_stays_as_it_is(spark, scratch_dir):
    with open(f"{scratch_dir}/products.csv", "w", encoding="utf-8", newline="") as f:
        f.write('product_id,product_name,aisle_id,department_id\n1," Dry ""wine"", 1L\nred ",3,2\n2,,3,\n3,"",4,2\n4, Käse ,4,2\n')
    products = read_csv_table(spark, scratch_dir, "products")
    assert [tuple(r) for r in products.orderBy("product_id").collect()] == [
        (1, ' Dry "wine", 1L\nred ', 3, 2), (2, None, 3, None), (3, "", 4, 2), (4, " Käse ", 4, 2)]
    report = {r.column_name: tuple(r)[2:] for r in table_profile({"products": products}).collect()}
    assert report == {"product_id": ("bigint", 4, 4, 4), "product_name": ("string", 4, 3, 3),
                      "aisle_id": ("int", 4, 4, 2), "department_id": ("int", 4, 3, 1)}


def test_a_value_of_the_wrong_type_stops_the_job(spark, scratch_dir):
    with open(f"{scratch_dir}/aisles.csv", "w", encoding="utf-8") as f:
        f.write("aisle_id,aisle\nfruit,1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_table(spark, scratch_dir, "aisles").collect()
