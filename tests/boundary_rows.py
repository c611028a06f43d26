"""Hand-written raw trips that sit on every cleaning boundary (made up for the tests)."""

import io

import pandas as pd

from farebox.sources.tables import RAW_TRIP_SCHEMA

BOUNDARY_CSV = """row_id,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,payment_type,tip_amount,total_amount
1,1,2016-01-04 05:00:00,2016-01-04 05:05:00,1,2,-73.98,40.75,-73.97,40.76,1,2,10
2,2,2016-01-04 05:00:00,2016-01-04 05:09:00,2,2,-73.90,40.70,-73.97,40.76,2,0,10
3,2,2016-01-04 12:00:00,2016-01-04 12:30:00,0,10,-73.99,40.85,-73.97,40.76,2,0,15
4,1,2016-01-05 17:00:00,2016-01-05 17:31:00,8,10.01,-73.98,40.75,-73.97,40.76,3,0,15
5,2,2016-01-09 21:00:00,2016-01-09 23:00:00,1,5,-73.98,40.75,-73.97,40.76,4,0,5
6,1,2016-01-10 04:59:59,2016-01-11 04:59:59,1,500,-75,40,-72,42,5,0,1000
7,3,2016-01-06 11:59:59,2016-01-06 12:09:59,1,3,-73.98,40.75,-73.97,40.76,7,30,150
8,1,2016-01-06 16:59:59,2016-01-06 17:09:59,1,3,-73.98,40.75,-73.97,40.76,6,30,150.01
9,2,2016-01-06 20:59:59,2016-01-06 21:09:59,,,,,,,,,12
10,1,2016-03-13 01:50:00,2016-03-13 03:10:00,1,4,-73.98,40.75,-73.97,40.76,1,1,20
11,1,not a time,2016-01-04 09:10:00,1,1,-73.98,40.75,-73.97,40.76,1,0,8
12,1,2016-01-04 09:00:00,,1,1,-73.98,40.75,-73.97,40.76,1,0,8
13,1,2016-01-04 09:01:00,2016-01-04 09:10:00,1,0,-73.98,40.75,-73.97,40.76,1,0,8
14,1,2016-01-04 09:02:00,2016-01-04 09:10:00,1,500.01,-73.98,40.75,-73.97,40.76,1,0,8
15,1,2016-01-04 09:03:00,2016-01-04 09:10:00,9,1,-73.98,40.75,-73.97,40.76,1,0,8
16,1,2016-01-04 09:04:00,2016-01-04 09:10:00,-1,1,-73.98,40.75,-73.97,40.76,1,0,8
17,1,2016-01-04 09:05:00,2016-01-04 09:10:00,1,1,-73.98,40.75,-73.97,40.76,1,0,0
18,1,2016-01-04 09:06:00,2016-01-04 09:06:00,1,1,-73.98,40.75,-73.97,40.76,1,0,8
19,1,2016-01-04 09:07:00,2016-01-05 09:07:01,1,1,-73.98,40.75,-73.97,40.76,1,0,8
20,1,2016-01-04 09:08:00,2016-01-04 09:10:00,1,1,0,0,-73.97,40.76,1,0,8
21,1,2016-01-04 08:00:00,2016-01-04 08:10:00,1,1,-73.98,40.75,-71.99,40.76,1,0,8
22,2,2016-01-04 08:00:00,2016-01-04 08:10:00,1,1,-73.98,40.75,-73.97,40.76,2,0,8
23,1,2016-01-06 20:59:59,2016-01-06 21:19:59,1,NaN,-73.98,40.75,-73.97,40.76,1,0,12
"""


def boundary_trips(spark):
    """The boundary rows as a raw trip DataFrame with the full raw schema (NaN kept as NaN)."""
    pdf = pd.read_csv(io.StringIO(BOUNDARY_CSV), dtype=str, keep_default_na=False)
    rows = []
    for rec in pdf.to_dict("records"):
        out = {}
        for field in RAW_TRIP_SCHEMA.fields:
            text = rec.get(field.name)
            if field.name == "source_file":
                out[field.name] = "boundary.csv"
            elif text is None or text == "":
                out[field.name] = None
            elif field.dataType.typeName() == "string":
                out[field.name] = text
            elif field.dataType.typeName() == "double":
                out[field.name] = float(text)
            else:
                out[field.name] = int(text)
        rows.append(out)
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
