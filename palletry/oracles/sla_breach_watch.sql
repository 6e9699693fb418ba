SELECT order_number, order_date, latest_ship_date, priority, status, order_type, carrier_code,
  epoch_us(TIMESTAMP '2026-11-30 22:00:00' - latest_ship_date) / 3600000000.0 hours_late
FROM o WHERE status NOT IN ('SHIPPED','CANCELLED','PACKED','LOADED','S','PROCESSING','SHIPPING') AND order_type NOT IN ('RT','RTV','SM') AND latest_ship_date < TIMESTAMP '2026-11-30 22:00:00'
