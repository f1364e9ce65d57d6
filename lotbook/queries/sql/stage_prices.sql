SELECT ticker, date, open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       volume AS traded_volume, metafile_name, metafile_modified
FROM ${price_rows}
QUALIFY row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY metafile_modified DESC, metafile_name DESC, open DESC, high DESC, low DESC, close DESC, volume DESC
) = 1
