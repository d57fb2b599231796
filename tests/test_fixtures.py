"""The loads on small delivered files written by the test, read back as CSV.

The files reproduce the awkward parts of real deliveries: a second extract with its
columns in another order, accents, a decimal passenger count, an impossible date,
a quoted field holding the separator and doubled quotes, and unmatched state codes.
All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tablekit.plans import aviation_reports as reports
from tablekit.plans import rentals as rental_plan
from tablekit.plans.flights import FLIGHT_SOURCE_HEADERS, airport_details, domestic_flights
from tablekit.plans.loads import AIRPORT_SOURCE_HEADERS
from tablekit.plans.rentals import LISTING_SOURCE_HEADERS, STATE_SOURCE_HEADERS
from tablekit.sources.files import read_delimited
from tablekit.sources.landing import from_source_headers

EXTRACT_1 = """Fecha;Hora UTC;Clase de Vuelo (todos los vuelos);Clasificación Vuelo;Tipo de Movimiento;Aeropuerto;Origen / Destino;Aerolinea Nombre;Aeronave;Pasajeros;Calidad dato
01/01/2021;00:02;Regular;Doméstico;Despegue;AAA;BBB;AIR ONE;AC-1;100;OK
02/01/2021;09:30;Regular;Domestico;Aterrizaje;BBB;AAA;AIR ONE;AC-1;;OK
03/01/2021;10:00;Regular;Internacional;Despegue;AAA;XXX;AIR TWO;AC-2;200;OK
04/01/2021;11:00;Regular;;Despegue;AAA;BBB;AIR TWO;AC-2;50;OK
05/01/2021;12:00;Regular;Doméstico ;Despegue;AAA;BBB;AIR TWO;AC-2;60;OK
"""

EXTRACT_2 = """Fecha;Hora UTC;Clase de Vuelo (todos los vuelos);Clasificación Vuelo;Tipo de Movimiento;Aeropuerto;Origen / Destino;Aerolinea Nombre;Pasajeros;Aeronave;Calidad dato
01/06/2022;23:59;Regular;DOMÉSTICO;Despegue;AAA;BBB;0;12.7;AC-2;OK
31/02/2022;08:00;Regular;domestico;Despegue;ZZZ;AAA;LÍNEAS SUR;x;AC-3;OK
01/01/2021;00:02;Regular;Doméstico;Despegue;AAA;BBB;AIR ONE;100;AC-1;OK
"""

AIRPORTS = """local;oaci;iata;tipo;denominacion;coordenadas;latitud;longitud;elev;uom_elev;ref;distancia_ref;direccion_ref;condicion;control;region;fir;uso;trafico;sna;concesionado;provincia;inhab
AAA;SAAA;AA1;Aeródromo;NORTE;34S 58W;-34.50;-58.50;5.5;Metros;Norte;2.5;NE;PUBLICO;CONTROL;R1;F1;CIVIL;Nacional;SI;SI;P1;NO
BBB;;;Aeródromo;SUR;40S 60W;-40.00;-60.10;;Metros;Sur;;S;PRIVADO;NOCONTROL;R2;F2;CIVIL;Nacional;NO;NO;P2;NO
"""

LISTINGS = """fuelType,rating,renterTripsTaken,reviewCount,location.city,location.country,location.latitude,location.longitude,location.state,owner.id,rate.daily,vehicle.make,vehicle.model,vehicle.type,vehicle.year,airportcity
ELECTRIC,4.5,10,8,Helena,US,1,1,MT,1,90,Acme,Arc,car,2019,
GASOLINE,4.49,5,4,Conway,US,1,1,AR,2,40,Acme,Arc,car,2018,
,2.5,7,1,Conway,US,1,1,AR,3,35,Orbit,3 Door,car,2015,
GASOLINE,5.0,99,9,Austin,US,1,1,TX,4,50,Acme,Arc,car,2020,
HYBRID,,3,0,Helena,US,1,1,MT,5,45,Orbit,Eco,car,2017,
DIESEL,4.0,20,2,Nowhere,US,1,1,ZZ,6,60,Orbit,Van,van,2016,
DIESEL,4.0,30,2,Nowhere,US,1,1,,7,60,Orbit,Van,van,2016,
"""

STATES = """geo_shape;Official Name State;United States Postal Service state abbreviation;fips_state_code;state_type;year;geo_point_2d
"{""a"": ""x;y""}";Montana;MT;30;state;2020;1
;Arkansas;AR;05;state;2020;1
;Texas;TX;48;state;2020;1
"""


@pytest.fixture(scope="module")
def files(scratch):
    folder = os.path.join(scratch, "delivered")
    os.makedirs(folder, exist_ok=True)
    paths = {}
    for name, text in [("e1.csv", EXTRACT_1), ("e2.csv", EXTRACT_2), ("airports.csv", AIRPORTS),
                       ("listings.csv", LISTINGS), ("states.csv", STATES)]:
        paths[name] = os.path.join(folder, name)
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(text)
    return paths


@pytest.fixture(scope="module")
def flights(spark, files):
    extracts = [
        from_source_headers(read_delimited(spark, files[n], sep=";"), FLIGHT_SOURCE_HEADERS) for n in ("e1.csv", "e2.csv")
    ]
    lines = extracts[0].unionByName(extracts[1])
    return domestic_flights(lines, ordered=True, deduplicate=False)


def test_domestic_flights_from_two_extracts(flights):
    got = [(r.fecha, r.horaUTC, r.pasajeros) for r in flights.collect()]
    assert got == [
        (dt.date(2022, 6, 1), "23:59", 12),
        (dt.date(2021, 1, 2), "09:30", 0),
        (dt.date(2021, 1, 1), "00:02", 100),
        (dt.date(2021, 1, 1), "00:02", 100),
        (None, "08:00", 0),
    ]


def test_top_airlines_and_aircraft(flights):
    airlines = [tuple(r) for r in reports.top_airlines_by_passengers(flights).collect()]
    assert airlines == [("AIR ONE", 200), ("0", 12), ("LÍNEAS SUR", 0)]
    aircraft = [tuple(r) for r in reports.top_aircraft_by_flights(flights).collect()]
    assert aircraft == [("AC-1", 3), ("AC-2", 1), ("AC-3", 1)]


def test_airport_details_and_enrichment(spark, files, flights):
    raw = from_source_headers(read_delimited(spark, files["airports.csv"], sep=";"), AIRPORT_SOURCE_HEADERS)
    airports = airport_details(raw)
    rows = {r.aeropuerto: r for r in airports.collect()}
    assert len(airports.columns) == 21
    assert rows["BBB"].elev is None and rows["BBB"].distancia_ref == 0.0
    assert rows["AAA"].latitud == "-34.50" and rows["AAA"].elev == pytest.approx(5.5)
    enriched = reports.flights_with_airports(flights, airports).collect()
    assert len(enriched) == 5
    assert [r.aeropuerto for r in enriched if r.provincia is None] == ["ZZZ"]


def _rentals(spark, files):
    listings = from_source_headers(read_delimited(spark, files["listings.csv"], sep=","), LISTING_SOURCE_HEADERS)
    states = from_source_headers(
        read_delimited(spark, files["states.csv"], sep=";", multiLine=True), STATE_SOURCE_HEADERS
    )
    return listings, states


def test_rental_table_and_reports(spark, files):
    listings, states = _rentals(spark, files)
    joined = rental_plan.listings_with_states(listings, states).collect()
    assert len(joined) == 7
    assert sorted(r.owner_id for r in joined if r.state_name is None) == [6, 7]
    rentals = rental_plan.car_rentals(listings, states)
    kept = sorted((r.owner_id, r.rating) for r in rentals.collect())
    assert kept == [(1, 5), (2, 4), (3, 3)]
    assert [tuple(r) for r in rental_plan.bottom_states_by_rentals(rentals).collect()] == [("Montana", 10), ("Arkansas", 12)]
    assert [tuple(r) for r in rental_plan.top_models_by_rentals(rentals).collect()] == [("Arc", "Acme", 15), ("3 Door", "Orbit", 7)]
    reasons = dict(tuple(r) for r in rental_plan.rental_exclusion_counts(listings, states).collect())
    assert reasons == {"cargada": 3, "sin_estado": 2, "texas": 1, "sin_rating": 1}


def test_swapped_columns_bind_by_header(spark, files):
    second = from_source_headers(read_delimited(spark, files["e2.csv"], sep=";"), FLIGHT_SOURCE_HEADERS)
    first_row = second.where("hora_utc = '23:59'").first()
    assert first_row.pasajeros == "12.7" and first_row.aeronave == "AC-2"
