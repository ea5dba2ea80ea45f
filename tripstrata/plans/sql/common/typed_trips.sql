SELECT COLUMNS('vendorid|passenger_count|ratecodeid|payment_type')::INTEGER,
       COLUMNS('_datetime$')::TIMESTAMP,
       COLUMNS('distance|itude|amount|extra|tax|surcharge')::DOUBLE,
       store_and_fwd_flag
FROM source
